"""Signature rules for license notices, as regexes over words set apart by single spaces.

Each line of `LICENSES` names a license: its label, a keyword that every
mention holds, the names it goes by, and its versions.  `rules()` turns each
name and version into signatures, from an explicit tag down to a bare name.
`SENTENCES` has what only the license texts and their notices say, for texts
that never name their license.
"""

from __future__ import annotations

from typing import NamedTuple

LICENSES = """
0bsd | bsd | (?:zero clause bsd|0bsd|bsd 0 clause|bsd zero clause) |
afl | academic | academic free | 1.1 1.2 2.0 2.1 3.0
agpl | affero | (?:gnu )?affero general public | 1.0 3.0
apache | apache | apache(?: software)? | 1.0 1.1 2.0
apsl | apple | apple public source | 1.0 1.1 1.2 2.0
artistic | artistic | (?:perl )?artistic | 1.0 2.0
beerware | beerware | beerware |
blueoak | blue | blue oak model | 1.0.0
boost | boost | boost(?: software)? | 1.0
bsd | bsd | bsd |
bsd-2-clause | bsd | (?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd) |
bsd-3-clause | bsd | (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd) |
bsd-4-clause | bsd | (?:bsd 4 clause|4 clause bsd|original bsd) |
busl | business | business source | 1.0 1.1
cc-by | by | (?:cc by|creative commons attribution) | 1.0 2.0 2.5 3.0 4.0
cc-by-nc | nc | cc by nc | 1.0 2.0 2.5 3.0 4.0
cc-by-nc | noncommercial | creative commons attribution noncommercial | 1.0 2.0 2.5 3.0 4.0
cc-by-nc-nd | nd | cc by nc nd | 1.0 2.0 2.5 3.0 4.0
cc-by-nc-sa | sa | cc by nc sa | 1.0 2.0 2.5 3.0 4.0
cc-by-nd | nd | cc by nd | 1.0 2.0 2.5 3.0 4.0
cc-by-sa | sa | cc by sa | 1.0 2.0 2.5 3.0 4.0
cc-by-sa | sharealike | creative commons attribution sharealike | 1.0 2.0 2.5 3.0 4.0
cc0 | cc0 | cc0 | 1.0
cddl | distribution | common development and distribution | 1.0 1.1
cecill | cecill | cecill | 1.0 2.0 2.1
cpl | common | common public | 1.0
ecl | educational | educational community | 1.0 2.0
epl | eclipse | eclipse public | 1.0 2.0
eupl | european | european union public | 1.0 1.1 1.2
fdl | documentation | (?:gnu )?free documentation | 1.1 1.2 1.3
gpl | general | (?:gnu )?general public | 1.0 2.0 3.0
gpl | gpl | (?:gnu )?gpl | 1.0 2.0 3.0
isc | isc | isc |
lgpl | lesser | (?:gnu )?(?:lesser|library) general public | 2.0 2.1 3.0
lgpl | lgpl | (?:gnu )?lgpl | 2.0 2.1 3.0
llama-community | llama | llama(?: 2| 3)? community |
lppl | latex | latex project public | 1.0 1.1 1.2 1.3
mit | mit | (?:mit|expat|mit x11) |
mit-0 | attribution | mit no attribution |
mpl | mozilla | mozilla public | 1.0 1.1 2.0
ms-pl | microsoft | microsoft public |
ms-rl | microsoft | microsoft reciprocal |
mulan | mulan | mulan permissive software | 1.0 2.0
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)? |
odbl | database | open database | 1.0
odc-by | commons | open data commons attribution | 1.0
ofl | font | (?:sil )?open font | 1.0 1.1
openrail | rail | (?:open rail|openrail|responsible ai)(?: m)? |
openssl | openssl | openssl |
osl | open | open software | 1.0 1.1 2.0 2.1 3.0
php | php | php | 3.0 3.01
postgresql | postgresql | postgresql |
psf | python | python(?: software foundation)? | 2.0
qpl | q | q public | 1.0
ruby | ruby | ruby |
sspl | server | server side public | 1.0
unlicense | unlicense | (?:the )?unlicense |
upl | universal | universal permissive | 1.0
vim | vim | vim |
w3c | w3c | w3c(?: software)? |
wtfpl | wtfpl | (?:wtfpl|do what the fuck you want to public) | 2.0
x11 | x11 | x11 |
zlib | zlib | zlib(?: libpng)? |
zpl | zope | zope public | 1.1 2.0 2.1
"""

#: Label, keyword and characteristic words of license texts and notices.
SENTENCES = """
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | portions | the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions of the software
isc | hereby | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd | redistributions | redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
bsd | redistributions | redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
bsd-3-clause | endorse | neither the name of (?:[^ ]+ ){1,20}may be used to endorse or promote products derived from this software
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
apache-2.0 | compliance | you may not use this file except in compliance with the license
apache-2.0 | irrevocable | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable (?:copyright|patent|except)
gpl | redistribute | is free software you can redistribute it and or modify it under the terms of the gnu general public license
lgpl | redistribute | is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
agpl | redistribute | is free software you can redistribute it and or modify it under the terms of the gnu affero general public license
gpl | verbatim | everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license
zlib | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
boost-1.0 | executable | solely in the form of machine executable object code generated by a source language processor
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | fuck | you just do what the fuck you want to
cc0-1.0 | waives | affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders
ofl | typefaces | the font software may be sold as part of a larger software package but no copy of one or more of the font software typefaces may be sold by itself
"""

#: Phrases that always count, whatever longer notice they stand in.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: How sure a signature is, by tier; a lower tier outranks a higher one.
CONFIDENCE = (1.0, 0.95, 0.9, 0.7)


class Rule(NamedTuple):
    """A signature; earlier rules of a tier come first."""

    keyword: str
    label: str
    tier: int
    base: bool
    pattern: str


def rules() -> list[Rule]:
    """All signatures, in order of priority."""
    found = [Rule(phrase.split()[0], label, 3, True, phrase) for phrase, label in BASE_PHRASES.items()]
    for line in LICENSES.strip().splitlines():
        label, keyword, name, versions = (part.strip() for part in line.split(" |"))
        for version in sorted(versions.split(), key=len, reverse=True):
            number = version.removesuffix(".0").replace(".", " ") + "(?: 0)?" * version.endswith(".0")
            exact, full = f"{label}-{version}", f"{name}(?: licen[sc]e)? (?:version |v )?v?{number}"
            found.append(Rule(keyword, exact, 0, False, f"spdx license identifier {full}(?: or later| only)?"))
            found.append(Rule(keyword, exact, 1, False, f"licen[sc]ed under (?:the |a )?(?:terms of the )?{full}(?: or later)?"))
            found.append(Rule(keyword, exact, 2, False, f"{name} licen[sc]e (?:version |v )?v?{number}(?: or later)?"))
        found.append(Rule(keyword, label, 1, False, f"(?:spdx license identifier|licen[sc]ed under(?: the| a)?(?: terms of the)?) {name}(?: licen[sc]e)?"))
        found.append(Rule(keyword, label, 3, False, name if "unlicense" in name else f"{name} licen[sc]e"))
    for line in SENTENCES.strip().splitlines():
        label, keyword, sentence = line.split(" | ")
        found.append(Rule(keyword, label, 1, False, sentence))
    return sorted(found, key=lambda rule: rule.tier)


def gate() -> str:
    """Every signature holds a match of this, so a text without any needs no further look."""
    keywords = sorted({line.split(" | ")[1] for line in SENTENCES.strip().splitlines()})
    return f"(?i)licen[sc]|spdx|{'|'.join(keywords)}"

