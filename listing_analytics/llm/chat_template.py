"""One chat template: how turns become a text, which parts of it train a model, and how to read them back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that chat models read as commands, of this template and of other common ones.
CONTROL_STRINGS = [START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
TRAINED_ROLE = "assistant"

_BARE_OR_ESCAPED = re.compile("|".join(f"{re.escape(c[0])}\\\\*{re.escape(c[1:])}" for c in CONTROL_STRINGS))
_ESCAPED = re.compile("|".join(f"{re.escape(c[0])}\\\\+{re.escape(c[1:])}" for c in CONTROL_STRINGS))
_TURN = re.compile(f"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL)


def escaped(text: str) -> str:
    """`text` with one more backslash after the first character of each control string, so that none is left."""
    return _BARE_OR_ESCAPED.sub(lambda found: f"{found[0][0]}\\{found[0][1:]}", text)


def unescaped(text: str) -> str:
    """What `escaped` was given."""
    return _ESCAPED.sub(lambda found: found[0][0] + found[0][2:], text)


def formatted(turns: Iterable[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation of (role, text), and the spans in it that train a model: the assistant's texts.

    Null roles and texts are written as empty ones.
    """
    parts, spans, place = [], [], 0
    for role, text in turns:
        name = escaped((role or "").replace("\\", "\\\\").replace("\n", "\\n"))
        head, body = f"{START}{name}\n", escaped(text or "")
        if role == TRAINED_ROLE:
            spans.append((place + len(head), place + len(head) + len(body)))
        parts += [head, body, f"{END}\n"]
        place += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def turns_of(text: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    line = {"\\\\": "\\", "\\n": "\n"}
    return [(re.sub(r"\\[\\n]", lambda found: line[found[0]], unescaped(role)), unescaped(body)) for role, body in _TURN.findall(text)]


def digests(text: str, spans: Iterable[tuple[int, int]]) -> dict[str, int | str]:
    """A formatted conversation read back: its turns and its trained texts, as lengths and SHA-256 digests."""
    turns = turns_of(text)
    trained = "".join(unescaped(text[start:end]) for start, end in spans)
    return {
        "n_turns": len(turns),
        "turns_sha256": hashlib.sha256("".join(f"{role}\n{body}\n" for role, body in turns).encode()).hexdigest(),
        "loss_chars": len(trained),
        "loss_sha256": hashlib.sha256(trained.encode()).hexdigest(),
        "formatted_chars": len(text),
    }
