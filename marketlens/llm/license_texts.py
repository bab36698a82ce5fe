"""Standard wording by which common licenses are granted, by SPDX name.

``-text`` marks a license's own text: all of a short one, the opening of a long one.
``-header`` marks what its authors recommend to put at the top of a file.
"""

_WARRANTY = ("without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. "
             "See the GNU {name} for more details.")
_GNU = ("This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as "
        "published by the Free Software Foundation; {version}. This {work} is distributed in the hope that it will "
        "be useful, but WITHOUT ANY WARRANTY; " + _WARRANTY)
_GNU_VERSIONS = [("GPL-2.0", "General Public License", "2", "program"),
                 ("GPL-3.0", "General Public License", "3", "program"),
                 ("LGPL-2.1", "Lesser General Public License", "2.1", "library"),
                 ("LGPL-3.0", "Lesser General Public License", "3", "program"),
                 ("AGPL-3.0", "Affero General Public License", "3", "program")]

_BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
              "that the following conditions are met: 1. Redistributions of source code must retain the above "
              "copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary "
              "form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
              "in the documentation and/or other materials provided with the distribution. ")
_BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
              "promote products derived from this software without specific prior written permission. ")
_BSD_END = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
            "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
            "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR "
            "ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT "
            "LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
            "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR "
            "TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF "
            "ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")

_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
       "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
       "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

STANDARD = {
    "MIT-text":
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, "
        "EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
        "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, "
        "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
        "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "BSD-2-Clause-text": _BSD_START + _BSD_END,
    "BSD-3-Clause-text": _BSD_START + _BSD_NAMES + _BSD_END,
    "Apache-2.0-header":
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    "Apache-2.0-text":
        "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by "
        "Sections 1 through 9 of this document. \"Licensor\" shall mean the copyright owner or entity authorized by "
        "the copyright owner that is granting the License.",
    "GPL-2.0-text":
        "The licenses for most software are designed to take away your freedom to share and change it. By contrast, "
        "the GNU General Public License is intended to guarantee your freedom to share and change free software--to "
        "make sure the software is free for all its users.",
    "GPL-3.0-text":
        "The GNU General Public License is a free, copyleft license for software and other kinds of works. The "
        "licenses for most software and other practical works are designed to take away your freedom to share and "
        "change the works.",
    "LGPL-2.1-text":
        "The licenses for most software are designed to take away your freedom to share and change it. By contrast, "
        "the GNU General Public Licenses are intended to guarantee your freedom to share and change free software--to "
        "make sure the software is free for all its users.",
    "LGPL-3.0-text":
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of "
        "the GNU General Public License, supplemented by the additional permissions listed below.",
    "AGPL-3.0-text":
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
        "specifically designed to ensure cooperation with the community in the case of network server software.",
    "MPL-2.0-header":
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "MPL-2.0-text":
        "\"Contributor\" means each individual or legal entity that creates, contributes to the creation of, or owns "
        "Covered Software.",
    "CC0-1.0-text":
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related "
        "Rights (defined below) upon the creator and subsequent owner(s) (each and all, an \"owner\") of an original "
        "work of authorship and/or a database (each, a \"Work\").",
}
for _spdx, _name, _version, _work in _GNU_VERSIONS:
    STANDARD[f"{_spdx}-or-later-header"] = _GNU.format(
        name=_name, work=_work,
        version=f"either version {_version} of the License, or (at your option) any later version")
    STANDARD[f"{_spdx}-only-header"] = _GNU.format(name=_name, work=_work, version=f"version {_version}")
for _short, _long in _CC.items():
    if _short != "BY":
        STANDARD[f"CC-{_short}-4.0"] = (
            f"This work is licensed under a Creative Commons {_long} 4.0 International License.")
    STANDARD[f"CC-{_short}-4.0-text"] = (
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
        f"conditions of this Creative Commons {_long} 4.0 International Public License (\"Public License\"). To the "
        "extent this Public License may be interpreted as a contract, You are granted the Licensed Rights in "
        "consideration of Your acceptance of these terms and conditions")
