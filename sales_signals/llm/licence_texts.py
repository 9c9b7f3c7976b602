"""Texts of well-known licences and the notices that name them."""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_CLAUSE_3 = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.

"""
BSD_3 = BSD_2.replace("THIS SOFTWARE IS PROVIDED", _CLAUSE_3 + "THIS SOFTWARE IS PROVIDED")

#: Whole texts and the titles that may stand above them.
WHOLE = [
    ("MIT", MIT, ["", "MIT License", "The MIT License", "The MIT License (MIT)"]),
    ("ISC", ISC, ["", "ISC License", "The ISC License", "ISC License (ISC)"]),
    ("BSD-2-Clause", BSD_2, ["", "BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License"]),
    ("BSD-3-Clause", BSD_3, ["", "BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License"]),
]
#: Short notices that name a licence.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
]

#: (licence, text) of all of these.
KNOWN = [(name, f"{title}\n\n{text}") for name, text, titles in WHOLE for title in titles] + NOTICES

#: (licence, digest of the canonical form) of longer texts as their authors publish
#: them, entire and without the appendix on how to apply them.
DIGESTS = [
    ("Apache-2.0", "3cbd0552680a615871343a7ecf9ceb6117ca08c094a5820cb00751ce83a43367"),
    ("Apache-2.0", "3a0b8a1d935bf0415e0a624172ebd1a38b13ccc87de68cdfde2de2b2bbdf1c9f"),
    ("Artistic-1.0-Perl", "64c3cef3f40196e89f99445eb68154c242eff24c735587cd11fb57436f3b05b8"),
    ("BSD-3-Clause", "21ce5e311a0ef74591e636cf6d0a236029bcaa0ee86324ac68d5748657aa8651"),
    ("CC0-1.0", "85fe8c5f6c898b7b7bdfb62efa4192f21f8c92b0d94d318e4a52dc7de615fc93"),
    ("GFDL-1.2", "36407d5a5d7fcd9b3b6e1e49f8b011f0540a641fb0d3cf99ecdaf8335c0cefbc"),
    ("GFDL-1.3", "1398d623ca47aab6d59cac7f6f98cff6801d2d8d4efebec32185c5739aecd8d1"),
    ("GPL-1.0", "b5314eba768c1b8d38ddf24447f83f76da06a97e2ad313a7fc561e97f330f5f2"),
    ("GPL-1.0", "8db7bf3e21fb9ca9d66b656ff1341ca5bb0ebfaef3a7818efc2415957f8144c8"),
    ("GPL-2.0", "d46ede51df59f8d57f8e24d04fb662b8ebe3bc789826f4bd4882b706ed9aec82"),
    ("GPL-2.0", "7e278a5587ce6cc7a78c7681c22c51ad58f66c17ce368ac94e7d023448c806bf"),
    ("GPL-3.0", "6878f42d4aac4e9134ce19140dc5887a1db7c7acddfcc97cbd29fb682e2da369"),
    ("GPL-3.0", "c2ba03472c58ae3ba0fbb3aa6f60104c98a7e94bad8911d9821e1928927a56ad"),
    ("LGPL-2.0", "af9d2a3e67310a41920217e8f4163a765ddc8b48e38871147f432df1b0b72729"),
    ("LGPL-2.0", "5d7e4dbd222a1fbe85a8168bc2424439220dfa1327e330959ab4ac3ff2507238"),
    ("LGPL-2.1", "8d346785065bcdc283d9da504248266033dfb642a20a0f9bbc58301ee78d7ca6"),
    ("LGPL-2.1", "16d3faff3cb51e451407b5e15d07ebad9d838beb95044ed72c832b160ff6f84d"),
    ("LGPL-3.0", "9dcd0ccb921d6154b8393b2b0a13f83af9e6bf9272832840e9c7603668717c5e"),
    ("MPL-1.1", "6b63dc03c6ca35e1e80d8dff2c9a29e55f88fc4318c00b9e580a8c595dc74ce5"),
    ("MPL-2.0", "a36f262e7821019212f427d3ef69c1def023de47f0aa2cf60fa6df7230e3846e"),
]
