"""Signatures of well-known licenses, in priority order.

Each pattern is a regular expression over a text's ``normalised_words`` joined by single spaces, so ``2.0``
becomes ``2 0``. Patterns match whole words only, and ``_`` is a single-word wildcard. Uppercase words are
prefilter keywords: a rule runs only on documents that contain one, so every match must include a keyword.
"""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Signature:
    """A detection rule. Rules without a ``label`` only suppress others; ``pinned`` labels are always reported."""

    label: str | None
    pattern: str
    confidence: float
    pinned: bool = False

    def __post_init__(self):
        if not self.keywords or "\\" in self.pattern or not 0 <= self.confidence <= 1:
            raise ValueError(
                f"{self.pattern!r} needs a keyword, no backslash and a confidence from 0 to 1"
            )

    @property
    def keywords(self) -> list[str]:
        return sorted(
            {word.lower() for word in re.findall("[0-9]*[A-Z][A-Z0-9]*", self.pattern)}
        )

    @property
    def regex(self) -> str:
        return self.pattern.lower().replace("_", r"\S++")


def _parse_signatures(
    confidence: float, table: str, pinned: bool = False
) -> tuple[Signature, ...]:
    """Parse a table with a label (``-`` for none) and a pattern on each line into signatures."""
    lines = [line.split(maxsplit=1) for line in table.strip().splitlines()]
    return tuple(
        Signature(None if label == "-" else label, pattern, confidence, pinned)
        for label, pattern in lines
    )


# Phrases that name a license without granting it.
_DENIALS = """
-  (not|never|no longer) (licen[cs]ed|released|available|distributed) under (the )?(MIT|BSD|ISC|GPL|LGPL)( licen[cs]e)?
-  (not|never|no longer) (licen[cs]ed|released|available) under the APACHE licen[cs]e( version)?( 2 0| 2)?
-  (in)?compatible with the (gnu )?(GPL|LGPL|AGPL)( v?[23])?
-  (GPL|LGPL|AGPL) (in)?compatible
-  (not|never|no longer) in the public DOMAIN
-  APACHE (http server|web server|helicopter|tribe|county)
-  MIT (press|media lab|technology review|sloan)
"""

# Sentences from the license texts themselves.
_TEXTS = """
mit            permission is HEREBY granted free of charge to any person obtaining a copy of this software
mit            this permission notice shall be included in all copies or SUBSTANTIAL portions of the software
isc            permission to use copy modify and( or)? distribute this software for any purpose with or without FEE
bsd-4-clause   all ADVERTISING materials mentioning features or use of this software must display the following
bsd-3-clause   neither the names? of( _){1,12} may be used to ENDORSE or promote products derived from this software
bsd            REDISTRIBUTION and use in source and binary forms with or without modification are permitted
bsd            REDISTRIBUTIONS of source code must retain the above copyright notice
apache-2       APACHE license version 2 0 january 2004
apache-2       licensed to the APACHE software foundation asf under one or more contributor license agreements
apache-1.1     this product includes software developed by the APACHE software foundation
gpl-3          GNU general public license version 3 29 june 2007
gpl-2          GNU general public license version 2 june 1991
gpl-1          GNU general public license version 1 february 1989
lgpl-3         GNU lesser general public license version 3 29 june 2007
lgpl-2.1       GNU lesser general public license version 2 1 february 1999
lgpl-2         GNU library general public license version 2 june 1991
agpl-3         gnu AFFERO general public license version 3 19 november 2007
agpl-3+        gnu AFFERO general public licen[cs]e as published by the free software foundation either version 3
lgpl-3+        GNU lesser general public licen[cs]e as published by the free software foundation either version 3
lgpl-2.1+      GNU lesser general public licen[cs]e as published by the free software foundation either version 2 1
lgpl-2+        GNU library general public licen[cs]e as published by the free software foundation either version 2
gpl-3+         GNU general public licen[cs]e as published by the free software foundation either version 3
gpl-2+         GNU general public licen[cs]e as published by the free software foundation either version 2
gpl-3          GNU general public licen[cs]e as published by the free software foundation version 3
gpl-2          GNU general public licen[cs]e as published by the free software foundation version 2
gfdl           with no INVARIANT sections no front cover texts and no back cover texts
mpl-2          this source code form is subject to the terms of the MOZILLA public license v 2 0
mpl-1.1        the contents of this file are subject to the MOZILLA public license version 1 1
cddl           the contents of this file are subject to the terms of the common development and DISTRIBUTION license
epl            the accompanying program is provided under the terms of this ECLIPSE public license
bsl-1          permission is HEREBY granted free of charge to any person or organization obtaining a copy
zlib           the origin of this software must not be MISREPRESENTED
zlib           altered source versions must be PLAINLY marked as such
unlicense      this is free and UNENCUMBERED software released into the public domain
cc0-1          has WAIVED all copyright and related or neighbou?ring rights to
ofl-1.1        this font software is licensed under the SIL open font license version 1 1
postgresql     for any purpose without fee and without a written agreement is HEREBY granted
artistic       you can REDISTRIBUTE it and or modify it under the same terms as perl( 5)? itself
beerware       you can buy me a BEER in return
json           the software shall be used for good not EVIL
fsf-permissive copying and distribution of this file with or without modification are PERMITTED in any medium
openssl        this product includes software developed by the OPENSSL project
commons-clause the license does not GRANT to you the right to sell the software
ms-pl          this license GOVERNS use of the accompanying software if you use the software you accept this license
"""

# SPDX identifiers and license URLs.
_TAGS_AND_LINKS = """
mit-0          SPDX license identifier mit 0
mit            SPDX license identifier mit
apache-2       SPDX license identifier apache 2 0
bsd-2-clause   SPDX license identifier bsd 2 clause
bsd-3-clause   SPDX license identifier bsd 3 clause
0bsd           SPDX license identifier 0bsd
isc            SPDX license identifier isc
gpl-2+         SPDX license identifier gpl 2 0 or later
gpl-2          SPDX license identifier gpl 2 0( only)?
gpl-3+         SPDX license identifier gpl 3 0 or later
gpl-3          SPDX license identifier gpl 3 0( only)?
lgpl-2.1+      SPDX license identifier lgpl 2 1 or later
lgpl-2.1       SPDX license identifier lgpl 2 1( only)?
lgpl-3+        SPDX license identifier lgpl 3 0 or later
lgpl-3         SPDX license identifier lgpl 3 0( only)?
agpl-3+        SPDX license identifier agpl 3 0 or later
agpl-3         SPDX license identifier agpl 3 0( only)?
mpl-2          SPDX license identifier mpl 2 0
epl-2          SPDX license identifier epl 2 0
bsl-1          SPDX license identifier bsl 1 0
busl-1.1       SPDX license identifier busl 1 1
cc0-1          SPDX license identifier cc0 1 0
unlicense      SPDX license identifier unlicense
zlib           SPDX license identifier zlib
cc-by-nc-nd    CREATIVECOMMONS org licenses by (nc nd|nd nc)
cc-by-nc-sa    CREATIVECOMMONS org licenses by nc sa
cc-by-nc       CREATIVECOMMONS org licenses by nc
cc-by-nd       CREATIVECOMMONS org licenses by nd
cc-by-sa       CREATIVECOMMONS org licenses by sa
cc-by          CREATIVECOMMONS org licenses by
cc0-1          CREATIVECOMMONS org publicdomain zero
public-domain  CREATIVECOMMONS org publicdomain mark
apache-2       APACHE org licenses license 2 0
mit            (OPENSOURCE org|CHOOSEALICENSE com) licenses? mit
bsd-3-clause   OPENSOURCE org licenses? bsd 3 clause
bsd-2-clause   OPENSOURCE org licenses? bsd 2 clause
agpl-3         GNU org licenses agpl( 3 0)?
lgpl-2.1       GNU org licenses (old licenses )?lgpl 2 1
lgpl-3         GNU org licenses lgpl( 3 0)?
gpl-2          GNU org licenses (old licenses )?gpl 2 0
gpl-3          GNU org licenses gpl( 3 0)?
gfdl           GNU org (licenses|copyleft) fdl
mpl-2          MOZILLA org (en us )?mpl 2 0
epl-2          ECLIPSE org legal epl (2 0|v20)
epl-1          ECLIPSE org legal epl v10
odbl           OPENDATACOMMONS org licenses odbl
odc-by         OPENDATACOMMONS org licenses by
pddl           OPENDATACOMMONS org licenses pddl
bsl-1          BOOST org license 1 0
unlicense      UNLICENSE org
"""

# Notices that name a specific license.
_NOTICES = """
agpl-3+        (AFFERO general public licen[cs]e|AGPL) (version |v ?)?3( 0)? or (any )?later
agpl-3+        AGPLV3 or (any )?later
agpl-3         (AFFERO general public licen[cs]e|AGPL) (version |v ?)?3( 0)?|AGPLV3
lgpl-3+        (LESSER general public licen[cs]e|LGPL) (version |v ?)?3( 0)? or (any )?later
lgpl-3+        LGPLV3 or (any )?later
lgpl-3         (LESSER general public licen[cs]e|LGPL) (version |v ?)?3( 0)?|LGPLV3
lgpl-2.1+      (LESSER general public licen[cs]e|LGPL) (version |v ?)?2 1 or (any )?later
lgpl-2.1       (LESSER general public licen[cs]e|LGPL) (version |v ?)?2 1|LGPLV2 1
lgpl-2         GNU library general public licen[cs]e (version |v ?)?2( 0)?
gpl-3+         (GNU general public licen[cs]e|GPL) (version |v ?)?3( 0)? or (any )?later
gpl-3+         GPLV3 or (any )?later
gpl-3          (GNU general public licen[cs]e|GPL) (version |v ?)?3( 0)?|GPLV3
gpl-3          version 3 of the GNU general public licen[cs]e
gpl-2+         (GNU general public licen[cs]e|GPL) (version |v ?)?2( 0)? or (any )?later
gpl-2+         GPLV2 or (any )?later
gpl-2          (GNU general public licen[cs]e|GPL) (version |v ?)?2( 0)?|GPLV2
gpl-2          version 2 of the GNU general public licen[cs]e
gfdl-1.3       (GNU free documentation licen[cs]e|GFDL) (version |v ?)?1 3
gfdl-1.2       (GNU free documentation licen[cs]e|GFDL) (version |v ?)?1 2
apache-2       (licen[cs]ed under the )?APACHE (software )?licen[cs]e (version |v ?)?2( 0)?
apache-2       APACHE v?2( 0)? licen[cs]ed?|under APACHE v?2( 0)?
apache-2       (APACHE lizenz|licen(ce|cia) APACHE) (version |versión )?2 0
apache-1.1     APACHE (software )?licen[cs]e (version |v ?)?1 1
mpl-2          (MOZILLA public licen[cs]e|MPL) (version |v ?)?2( 0)?
mpl-1.1        (MOZILLA public licen[cs]e|MPL) (version |v ?)?1 1
epl-2          (ECLIPSE public licen[cs]e|EPL) (version |v ?)?2 0
epl-1          (ECLIPSE public licen[cs]e|EPL) (version |v ?)?1 0
eupl-1.2       (EUROPEAN union public licen[cs]e|EUPL) (version |v ?)?1 2
eupl-1.1       (EUROPEAN union public licen[cs]e|EUPL) (version |v ?)?1 1
cddl-1.1       CDDL (version |v ?)?1 1
cddl-1         CDDL (version |v ?)?1 0
bsd-4-clause   BSD (4|four) clause|(4|four) clause BSD|original BSD licen[cs]e
bsd-3-clause   BSD (3|three) clause|(3|three) clause BSD|(new|modified|revised) BSD licen[cs]e
bsd-2-clause   BSD (2|two) clause|(2|two) clause BSD|(simplified BSD|FREEBSD) licen[cs]e
0bsd           BSD zero clause|zero clause BSD|0BSD
mit-0          MIT no attribution
artistic-2     ARTISTIC licen[cs]e (version |v ?)?2 0
artistic-1     ARTISTIC licen[cs]e (version |v ?)?1 0
afl-3          ACADEMIC free licen[cs]e (afl )?(version |v ?)?3 0
osl-3          open SOFTWARE licen[cs]e (osl )?(version |v ?)?3 0
ecl-2          EDUCATIONAL community licen[cs]e (version |v ?)?2 0
bsl-1          BOOST software licen[cs]e( version 1 0)?
busl-1.1       BUSINESS source licen[cs]e 1 1|BUSL 1 1
elastic-2      ELASTIC licen[cs]e (version |v ?)?2( 0)?
ofl-1.1        (open FONT licen[cs]e|OFL) (version |v ?)?1 1
lppl           LATEX project public licen[cs]e|LPPL
psf            PYTHON software foundation licen[cs]e|PSF licen[cs]e
php-3.01       version 3 01 of the PHP licen[cs]e|PHP licen[cs]e (version |v ?)?3 01
upl-1          universal PERMISSIVE licen[cs]e
mulan-2        MULAN (psl|permissive software licen[cs]e) (version |v ?)?2
cecill-b       CECILL b
cecill-c       CECILL c
ms-pl          MICROSOFT public licen[cs]e
ms-rl          MICROSOFT reciprocal licen[cs]e
ncsa           university of illinois NCSA open source licen[cs]e
sspl           SERVER side public licen[cs]e|SSPL
polyform-nc    POLYFORM noncommercial
cdla-permissive (CDLA|community data license AGREEMENT) permissive
cdla-sharing   (CDLA|community data license AGREEMENT) sharing
odbl           open DATABASE licen[cs]e|ODBL
odc-by         open data COMMONS attribution licen[cs]e|ODC by
pddl           public domain DEDICATION and licen[cs]e|PDDL 1 0
ogl            open GOVERNMENT licen[cs]e
etalab         licence OUVERTE( version)? [12] 0|licence ETALAB
dl-de          DATENLIZENZ deutschland
cc0-1          CC0( 1 0)?( universal)?( public domain dedication)?|creative COMMONS zero
cc-by-nc-nd-4  CC by nc nd 4 0|ATTRIBUTION non ?commercial no ?deriv(atives|s) 4 0
cc-by-nc-nd-3  CC by nc nd 3 0|ATTRIBUTION non ?commercial no ?deriv(atives|s) 3 0
cc-by-nc-sa-4  CC by nc sa 4 0|ATTRIBUTION non ?commercial share ?alike 4 0
cc-by-nc-sa-3  CC by nc sa 3 0|ATTRIBUTION non ?commercial share ?alike 3 0
cc-by-nc-4     CC by nc 4 0|ATTRIBUTION non ?commercial 4 0
cc-by-nc-3     CC by nc 3 0|ATTRIBUTION non ?commercial 3 0
cc-by-nd-4     CC by nd 4 0|ATTRIBUTION no ?deriv(atives|s) 4 0
cc-by-nd-3     CC by nd 3 0|ATTRIBUTION no ?deriv(atives|s) 3 0
cc-by-sa-4     CC by sa 4 0|ATTRIBUTION share ?alike 4 0
cc-by-sa-3     CC by sa 3 0|ATTRIBUTION share ?alike 3 0
cc-by-sa-2     CC by sa 2 0|ATTRIBUTION share ?alike 2 0
cc-by-4        CC by 4 0|commons ATTRIBUTION 4 0
cc-by-3        CC by 3 0|commons ATTRIBUTION 3 0
cc-by-2        CC by 2 0|commons ATTRIBUTION 2 0
"""

# Phrases that are always reported, so a more specific rule never hides them from an audit.
_PINNED = """
mit            under the MIT license
apache-2       APACHE license version 2
cc-by-nc       CC by nc
"""

# Notices that name a license family without a version, or that reserve rights.
_FAMILIES = """
cc-by-nc-nd    CC by nc nd|commons ATTRIBUTION non ?commercial no ?deriv(atives|ative works|s)
cc-by-nc-nd    NAMENSNENNUNG nicht ?kommerziell keine ?bearbeitung(en)?
cc-by-nc-nd    ATTRIBUTION pas d utilisation commerciale pas de modification
cc-by-nc-nd    (reconocimiento|atribución) NOCOMERCIAL sin(obra)?derivadas?
cc-by-nc-sa    CC by nc sa|commons ATTRIBUTION non ?commercial share ?alike
cc-by-nc-sa    NAMENSNENNUNG nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc-sa    ATTRIBUTION pas d utilisation commerciale partage dans les mêmes conditions
cc-by-nc-sa    (reconocimiento|atribución) NOCOMERCIAL compartirigual
cc-by-nc       commons ATTRIBUTION non ?commercial
cc-by-nc       NAMENSNENNUNG nicht ?kommerziell
cc-by-nc       ATTRIBUTION pas d utilisation commerciale
cc-by-nc       (reconocimiento|atribución) NOCOMERCIAL
cc-by-nd       CC by nd|commons ATTRIBUTION no ?deriv(atives|ative works|s)
cc-by-nd       NAMENSNENNUNG keine ?bearbeitung(en)?|ATTRIBUTION pas de modification
cc-by-nd       (reconocimiento|atribución) (SINOBRADERIVADA|SINDERIVADAS)
cc-by-sa       CC by sa|commons ATTRIBUTION share ?alike
cc-by-sa       NAMENSNENNUNG weitergabe unter gleichen bedingungen
cc-by-sa       ATTRIBUTION partage dans les mêmes conditions
cc-by-sa       (reconocimiento|atribución) COMPARTIRIGUAL
cc-by          (under|licen[cs]e) CC by|CC by licen[cs]e|creative COMMONS (attribution|namensnennung|reconocimiento)
mit            MIT (x11 |expat |style )?licen[cs]ed?|EXPAT licen[cs]e
mit            (licen[cs]ed|released) under MIT|unter der MIT lizenz|(sous|bajo) (la )?licen(ce|cia) MIT
isc            ISC licen[cs]e
bsd            BSD (style |like )?licen[cs]ed?
zlib           ZLIB (libpng )?licen[cs]e
postgresql     POSTGRESQL licen[cs]e
unlicense      the UNLICENSE
wtfpl          WTFPL
beerware       (BEERWARE|BEER ware) licen[cs]e
openrail       OPENRAIL( m)?|CREATIVEML open rail
cecill         licen[cs]e CECILL|CECILL licen[cs]e
agpl           AFFERO general public licen[cs]e
lgpl           (LESSER|GNU library) general public licen[cs]e
gpl            GNU (general )?public licen[cs]e
gpl            licence publique générale GNU|licencia pública general (de )?GNU
gfdl           GNU free documentation licen[cs]e
apache         APACHE (software )?licen[cs]e
mpl            MOZILLA public licen[cs]e
epl            ECLIPSE public licen[cs]e
eupl           EUROPEAN union public licen[cs]e
no-ai-training (may|must) not be used (to TRAIN|for TRAINING) (any )?(ai|artificial intelligence|machine learning)
no-ai-training (rights are reserved including those for|reserves the right to) text and data MINING
non-commercial for (personal (and )?)?(NONCOMMERCIAL|non COMMERCIAL) (use|purposes) only
proprietary    PROPRIETARY and confidential|confidential and PROPRIETARY
proprietary    (UNAUTHORIZED|UNAUTHORISED) (copying|reproduction|distribution)( _){0,8} is (strictly )?prohibited
proprietary    no part of this (publication|book|document|work) may be REPRODUCED
proprietary    may not be (published broadcast rewritten or REDISTRIBUTED|REPRODUCED without( _){0,4} permission)
proprietary    end user licen[cs]e AGREEMENT
public-domain  (released|dedicated|placed) (in|into|to) the public DOMAIN|no rights RESERVED
public-domain  this (work|file|image|text|code) is in the public DOMAIN
public-domain  ist GEMEINFREI|est dans le DOMAINE public|es de DOMINIO público
all-rights-reserved all rights RESERVED
all-rights-reserved alle rechte VORBEHALTEN
all-rights-reserved tous DROITS réservés
all-rights-reserved todos los derechos RESERVADOS|todos os direitos RESERVADOS
all-rights-reserved tutti i diritti RISERVATI|alle rechten VOORBEHOUDEN
"""

# Bare mentions, which are only a weak signal.
_MENTIONS = """
agpl           AGPL
lgpl           LGPL
gpl            GPL
gfdl           GFDL
eupl           EUPL
cddl           CDDL
creative-commons creative COMMONS|some rights RESERVED
copyright      COPYRIGHT (c |© )?(19|20)[0-9]{2}
"""

SIGNATURES = (
    *_parse_signatures(0.0, _DENIALS),
    *_parse_signatures(1.0, _TEXTS),
    *_parse_signatures(0.95, _TAGS_AND_LINKS),
    *_parse_signatures(0.9, _NOTICES),
    *_parse_signatures(0.8, _PINNED, pinned=True),
    *_parse_signatures(0.7, _FAMILIES),
    *_parse_signatures(0.3, _MENTIONS),
)
