"""SentencePiece encoding through a table of distinct chunks.

In a model whose pieces never hold a white-space marker after another
character, no piece can reach from one marked word into the next.  The
segmentation of a text is then the segmentations of its marked words, one
after the other.  Each task segments a distinct marked word once, keeps its
ids as packed bytes, and joins those by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.llm.memory import give_back

MARK = "▁"
#: Texts whose ids and decoded copies a task holds at once.
ENCODED_TOGETHER = 1000
_MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")


def load_model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The processor of a serialized model; an error if the model's words can't be segmented one by one."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    crossing = next((p for p in pieces if MARK in p.lstrip(MARK)), None)
    if crossing is not None:
        raise ValueError(f"piece {crossing!r} crosses a white-space marker")
    probe = " a  b ﬁ "
    if processor.decode(processor.encode(probe)) != probe:
        raise ValueError("the model rewrites texts before it segments them")
    return processor


class ChunkTable(dict):
    """Packed ids by marked word, found when first asked for; starts anew when it holds `limit` characters."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor, limit: int = 30_000_000):
        super().__init__()
        self.processor, self.limit, self.held = processor, limit, 0

    def __missing__(self, chunk: str) -> bytes:
        if self.held >= self.limit:
            self.clear()
            self.held = 0
        # The processor puts a marker before whatever it encodes, so the chunk's first one is left out.
        ids = self.processor.encode(chunk[1:]) if len(chunk) > 1 else [self.processor.piece_to_id(MARK)]
        packed = self[chunk] = np.array(ids, "<u4").tobytes()
        self.held += len(chunk) + 50
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of `text` between the begin and end ids, as little-endian unsigned 32-bit integers."""
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.processor.bos_id(), self.processor.eos_id()))
        chunks = _MARKED_WORD.findall(MARK + text.replace(" ", MARK)) if text else []
        return b"".join([begin, *map(self.__getitem__, chunks), end])


def encode_and_decode(spark: SparkSession, documents: DataFrame, model_path: str | None = None, text_column: str = "text") -> DataFrame:
    """`documents` with token_ids (packed little-endian unsigned 32-bit), n_tokens and decoded_text (the ids turned back into text).

    Null is encoded as the empty text.  `model_path` is read on the driver and
    defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    load_model(model)
    shared = spark.sparkContext.broadcast(model)

    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        processor = load_model(shared.value)
        table = ChunkTable(processor)
        for texts in (batch[i : i + ENCODED_TOGETHER] for batch in batches for i in range(0, len(batch), ENCODED_TOGETHER)):
            ids = [table.encode(text or "") for text in texts]
            decoded = [processor.decode(np.frombuffer(packed, "<u4").tolist()) for packed in ids]
            yield pd.DataFrame({"token_ids": ids, "decoded_text": decoded})
            give_back()

    encode = F.pandas_udf(encoded, "token_ids binary, decoded_text string")
    result = documents.withColumn("__encoded", encode(F.col(text_column)))
    return result.select(
        *[F.col(f"`{c}`") for c in documents.columns if c not in ("token_ids", "n_tokens", "decoded_text")],
        "__encoded.token_ids",
        (F.octet_length("__encoded.token_ids") / 4).cast("long").alias("n_tokens"),
        "__encoded.decoded_text",
    )
