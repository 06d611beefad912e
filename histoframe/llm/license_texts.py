"""Signatures of license texts: sentences that tell a license even where its name is not given.

Patterns read a text as lower-case words with one blank between them, so punctuation and line breaks do not
matter. Quoted terms are left out of them, because typographic quotes stay attached to their words.
"""

from __future__ import annotations

_MIT = "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"
_BSD = "redistribution and use (?:of this software )?in source and binary forms(?: with or without modification)?(?: is| are)? permitted"
_ISC = "permission to use copy modify (?:and )?(?:or )?distribute this software for any purpose with or without fee is hereby granted"
_HPND = "permission to use copy modify (?:and )?distribute (?:and sell )?this software and its documentation for any purpose"
#: A BSD license up to a condition before its disclaimer that tells the variant.
_BSD_TO = _BSD + " (?:(?!warranties)[^ ]+ ){10,160}?"
_GNU = ("(?:{1} of the gnu {0}general public licen[sc]e as published"
        "|gnu {0}general public licen[sc]e (?:{1} )?as published by the free software foundation (?:either )?{1})")
_CC = "creative commons attribution {0}(?:[1-4] [05] (?:[a-z]+ )?)?(?:public )?licen[sc]e"

#: Keyword that gates the signature, label, pattern, priority. The more special of two texts has the higher priority.
SIGNATURES = [
    # Permissive grants
    ("permission is hereby granted", "mit", _MIT, 5),
    ("permission is hereby granted", "mit-0", _MIT + " (?:[^ ]+ ){10,60}?furnished to do so (?:the|this) software is provided", 6),
    ("permission is hereby granted", "ncsa", _MIT + " the [^ ]+ to deal with the software without restriction", 6),
    ("shall not be used in advertising", "x11", "except as contained in this notice the names? of (?:[^ ]+ ){1,20}?shall not be used in advertising", 5),
    ("permission is hereby granted", "bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation", 5),
    ("permission is hereby granted", "ofl-1.1", "permission is hereby granted free of charge to any person obtaining a copy of the font software", 5),
    ("permission is hereby granted", "unicode", "permission is hereby granted free of charge to any person obtaining a copy of (?:the unicode )?data files", 5),
    ("permission is hereby granted", "upl-1.0", "permission is hereby granted free of charge to any person obtaining a copy of this software associated documentation and or data", 5),
    ("hereby granted", "isc", _ISC, 5),
    ("hereby granted", "0bsd", _ISC + " (?:the|this) software is provided", 6),
    ("permission to use copy modify", "hpnd", _HPND + "(?: and)?(?: is hereby granted)? without fee", 5),
    ("permission to use copy modify", "ntp", _HPND + " with or without fee is hereby granted", 5),
    ("permission to use copy modify", "postgresql", _HPND + " without fee and without a written agreement is hereby granted", 6),
    ("the authors hereby grant permission", "tcl", "the authors hereby grant permission to use copy modify distribute and license this software and its documentation", 5),
    ("shall be used for good", "json", "the software shall be used for good not evil", 5),
    ("as much permission to work with this software", "blueoak-1.0.0", "everyone as much permission to work with this software as possible", 5),
    ("redistribution and use", "bsd", _BSD, 5),
    ("redistribution and use", "bsd-2-clause", _BSD + " (?:(?!neither|endorse|advertising|acknowledge?ment|accompanied)[^ ]+ ){10,100}?this software is provided", 6),
    ("redistribution and use", "bsd-3-clause", _BSD + " (?:(?!warranties|advertising|acknowledge?ment|accompanied)[^ ]+ ){10,140}?endorse or promote products", 6),
    ("redistribution and use", "bsd-4-clause", _BSD_TO + "advertising materials mentioning features or use of this software", 6),
    ("no express or implied licenses to any party", "bsd-3-clause-clear", "no express or implied licenses to any party s patent rights are granted by this license", 5),
    ("redistribution and use", "sleepycat", _BSD_TO + "redistributions in any form must be accompanied by information on how to obtain complete source code", 6),
    ("a bsd style license", "bsd", "use of this source code is governed by a bsd style license", 5),
    ("an mit style license", "mit", "use of this source code is governed by an mit style license", 5),
    ("the origin of this software must not be misrepresented", "zlib", "the origin of this software must not be misrepresented", 5),
    ("permission is granted to anyone to use this software", "zlib", "permission is granted to anyone to use this software for any purpose including commercial applications", 5),
    ("redistribution and use", "apache-1.0", _BSD_TO + "this product includes software developed by the apache group", 7),
    ("redistribution and use", "apache-1.1", _BSD_TO + "this product includes software developed by the apache software foundation", 7),
    ("except in compliance with the license", "apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at https? www apache org licenses license 2 0", 5),
    ("each contributor hereby grants to you", "apache-2.0", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license", 5),
    ("redistribution and use", "openssl", _BSD_TO + "this product includes software developed by the openssl project", 7),
    ("this product includes php", "php-3.01", "this product includes php(?: software)? freely available from", 5),
    ("the python software foundation", "psf-2.0", "this license agreement is between the python software foundation (?:[^ ]+ )?and the individual or organization", 5),
    ("no restrictions on distributing unmodified copies of vim", "vim", "there are no restrictions on distributing unmodified copies of vim", 5),
    ("verbatim copies of the source form of the software", "ruby", "you may make and give away verbatim copies of the source form of the software without restriction", 5),
    ("as long as you retain this notice", "beerware", "as long as you retain this notice you can do whatever you want with this stuff", 5),
    ("you just do what the fuck", "wtfpl", "you just do what the fuck you want to", 5),
    ("the work of the independent jpeg group", "ijg", "this software is based in part on the work of the independent jpeg group", 5),
    ("and or copying this work", "w3c", "by obtaining (?:using )?and or copying this work you the licensee agree", 5),
    ("conditions and limitations a no trademark license", "ms-pl", "conditions and limitations a no trademark license", 5),
    ("conditions and limitations a reciprocal grants", "ms-rl", "conditions and limitations a reciprocal grants", 5),
    # Dedications to the public
    ("free and unencumbered software", "unlicense", "this is free and unencumbered software released into the public domain", 5),
    ("anyone is free to copy modify publish", "unlicense", "anyone is free to copy modify publish use compile sell or distribute this software", 5),
    ("associated a work with this deed", "cc0-1.0", "the person who associated a work with this deed has dedicated the work to the public domain", 5),
    ("waived all copyright and related", "cc0-1.0", "has waived all copyright and related or neighboring rights to", 5),
    ("affirmer hereby overtly", "cc0-1.0", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives", 5),
    # Copyleft notices and texts
    ("gnu general public", "gpl-2.0", _GNU.format("", "version 2"), 5),
    ("gnu general public", "gpl-3.0", _GNU.format("", "version 3"), 5),
    ("gnu lesser general public", "lgpl-2.1", _GNU.format("lesser ", "version 2 1"), 5),
    ("gnu lesser general public", "lgpl-3.0", _GNU.format("lesser ", "version 3"), 5),
    ("gnu library general public", "lgpl-2.0", _GNU.format("library ", "version 2"), 5),
    ("gnu affero general public", "agpl-3.0", _GNU.format("affero ", "version 3"), 5),
    ("intended to guarantee your freedom to share and change free software", "gpl-2.0", "the gnu general public license is intended to guarantee your freedom to share and change free software", 5),
    ("intended to guarantee your freedom to share and change all versions", "gpl-3.0", "the gnu general public license is intended to guarantee your freedom to share and change all versions of a program", 5),
    ("in the case of network server software", "agpl-3.0", "ensure cooperation with the community in the case of network server software", 5),
    ("some specially designated software packages", "lgpl-2.1", "applies to some specially designated software packages typically libraries", 5),
    ("some specially designated free software foundation software", "lgpl-2.0", "applies to some specially designated free software foundation software", 5),
    ("lesser general public license incorporates", "lgpl-3.0", "gnu lesser general public license incorporates the terms and conditions of version 3", 5),
    ("permission is granted to copy distribute and or modify this document", "gfdl-1.3", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license", 5),
    ("if a copy of the mpl was not distributed", "mpl-2.0", "if a copy of the mpl was not distributed with this file you can obtain one at", 5),
    ("subject to the mozilla public", "mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1", 5),
    ("the common development and distribution license", "cddl-1.0", "subject to the terms of the common development and distribution license", 5),
    ("the terms of this eclipse public", "epl-2.0", "the accompanying program is provided under the terms of this eclipse public license", 5),
    ("the terms of the eclipse public", "epl-1.0", "made available under the terms of the eclipse public license v ?1 0", 5),
    ("the terms of the eclipse public", "epl-2.0", "made available under the terms of the eclipse public license (?:v ?)?2 0", 5),
    ("the terms of this common public", "cpl-1.0", "the accompanying program is provided under the terms of this common public license", 5),
    ("the conditions under which a package may be copied", "artistic-1.0", "the intent of this document is to state the conditions under which a package may be copied", 5),
    ("the terms under which a given free software package", "artistic-2.0", "this license establishes the terms under which a given free software package may be copied", 5),
    ("european union public licen", "eupl-1.2", "this european union public licen[sc]e (?:the )?(?:[^ ]+ )?applies to the work", 5),
    ("governed by the cecill", "cecill-2.1", "this software is governed by the cecill license under french law", 5),
    ("the latex project public", "lppl-1.3", "distributed and or modified under the conditions of the latex project public license", 5),
    ("the open database license", "odbl-1.0", "the open database license (?:[^ ]+ )?is a license agreement intended to allow users to freely share", 5),
    ("the open data commons attribution license", "odc-by-1.0", "the open data commons attribution license is a license agreement intended to allow users to freely share", 5),
    ("creative commons attribution", "cc-by", _CC.format(""), 5),
    ("creative commons attribution", "cc-by-sa", _CC.format("share ?alike "), 6),
    ("creative commons attribution", "cc-by-nd", _CC.format("no ?deriv(?:ative)?s? (?:works )?"), 6),
    ("creative commons attribution", "cc-by-nc", _CC.format("non ?commercial "), 6),
    ("creative commons attribution", "cc-by-nc-sa", _CC.format("non ?commercial share ?alike "), 7),
    ("creative commons attribution", "cc-by-nc-nd", _CC.format("non ?commercial no ?deriv(?:ative)?s? (?:works )?"), 7),
    # Source that may be read, but not used freely
    ("available to third parties as a service", "sspl-1.0", "if you make the functionality of the program or a modified version available to third parties as a service", 5),
    ("non production use of the licensed work", "busl-1.1", "create derivative works redistribute and make non production use of the licensed work", 5),
    ("to third parties as a hosted or managed service", "elastic-2.0", "you may not provide the software to third parties as a hosted or managed service", 5),
    ("the right to sell the software", "commons-clause", "does not grant to you the right to sell the software", 5),
    ("use the llama materials", "llama", "you will not use the llama materials or any output", 5),
    ("unauthorized copying of this file", "proprietary", "unauthorized copying of this file via any medium is strictly prohibited", 5),
    ("the confidential and proprietary information of", "proprietary", "this software is the confidential and proprietary information of", 5),
]

#: Reservations of rights ahead of a grant, which lifts them. No other license may be named in between.
RESERVED = ("(?:all rights reserved (?:(?!all rights reserved|licen|spdx|releas|distribut|publish|available|covered|domain"
            "|permission|redistribution|hereby|confidential)[^ ]+ ){0,30}?){0,20}")
