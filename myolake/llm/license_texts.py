"""Well-known licence texts and one-line licence notices, by licence id.

The long texts are files in the folder ``licenses``, named by licence id.
"""

import re
from collections.abc import Iterator
from pathlib import Path

_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

# Where to write for a copy of the GNU licences, as copies from different years have it.
_ADDRESS = re.compile(r"51 Franklin St(reet)?, Fifth Floor,\s+Boston,?\s+MA\s+02110-1301,?\s+USA")
_ADDRESSES = (
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301, USA",
    "51 Franklin St, Fifth Floor, Boston, MA 02110-1301, USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307, USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
)
_END = "END OF TERMS AND CONDITIONS"


def _long_texts() -> Iterator[tuple[str, str]]:
    """Every long text as it is, with each address, and without the advice on its use at the end."""
    for file in sorted((Path(__file__).parent / "licenses").glob("*.txt")):
        text = file.read_text(encoding="utf-8")
        for variant in {text, *(_ADDRESS.sub(address, text) for address in _ADDRESSES)}:
            yield file.stem, variant
            if _END in variant:
                yield file.stem, variant.partition(_END)[0] + _END


def _title_lines() -> tuple[str, ...]:
    """Lines that only name a licence, in lower case and without punctuation."""
    names = (
        "mit", "expat", "isc", "bsd", "new bsd", "revised bsd", "modified bsd", "simplified bsd", "bsd 2 clause", "bsd 3 clause",
        "2 clause bsd", "3 clause bsd", "bsd 2 clause simplified", "bsd 3 clause new or revised", "bsd zero clause",
        "zero clause bsd", "apache", "zlib", "boost software", "artistic", "mozilla public", "gnu general public",
        "gnu lesser general public", "gnu library general public", "gnu free documentation",
    )
    versions = (
        "version 1 february 1989", "version 2 june 1991", "version 3 29 june 2007", "version 2 1 february 1999",
        "version 1 2 november 2002", "version 1 3 3 november 2008", "version 2 0 january 2004", "version 1 0 august 17th 2003",
        "version 1 1", "version 2 0",
    )
    titles = [f"{the}{name} license{short}" for the in ("", "the ") for name in names for short in ("", " mit", " isc", " iscl", " expat")]
    joined = [f"{name} license {version}" for name in names for version in versions]
    others = ("https www apache org licenses", "the unlicense", "unlicense", "0bsd", "creative commons legal code", "cc0 1 0 universal")
    return (*titles, *joined, *versions, *others)


TITLE_LINES = _title_lines()

_BSD_3 = f"""{_BSD}
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

{_WARRANTY}"""


def _bulleted(text: str) -> str:
    return re.sub(r"(?m)^[0-9]\. ", "* ", text)


LICENSE_TEXTS = (
    (
        "MIT",
        """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    ("BSD-2-Clause", f"{_BSD}\n{_WARRANTY}"),
    ("BSD-2-Clause", _bulleted(f"{_BSD}\n{_WARRANTY}")),
    ("BSD-3-Clause", _BSD_3),
    ("BSD-3-Clause", _bulleted(_BSD_3)),
    (
        "ISC",
        _ISC.format(condition=", provided that the above copyright notice and this permission notice appear in all copies"),
    ),
    ("0BSD", _ISC.format(condition="")),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    *_long_texts(),
)
