"""Templates of common licences: full texts, names and headers, by SPDX identifier."""

from __future__ import annotations

from pathlib import Path

#: One file per licence, named by its identifier.
TEXTS = Path(__file__).parent / "license_texts"

#: Names as they stand in short notices.
NAMES = [
    ("0BSD", "BSD Zero Clause License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Artistic-2.0", "Artistic License 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", "Simplified BSD License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "New BSD License"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("EPL-1.0", "Eclipse Public License, Version 1.0"),
    ("EPL-2.0", "Eclipse Public License, Version 2.0"),
    ("ISC", "ISC License"),
    ("MIT", "MIT License"),
    ("MPL-1.1", "Mozilla Public License, Version 1.1"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("OFL-1.1", "SIL Open Font License, Version 1.1"),
    ("Unlicense", "Unlicense"),
    ("Zlib", "zlib License"),
]

#: Licences that come as one version only or with any later one.
GNU = [
    ("GPL", "General Public License", ["1.0", "2.0", "3.0"]),
    ("LGPL", "Library General Public License", ["2.0"]),
    ("LGPL", "Lesser General Public License", ["2.1", "3.0"]),
    ("AGPL", "Affero General Public License", ["3.0"]),
    ("GFDL", "Free Documentation License", ["1.1", "1.2", "1.3"]),
]

#: Parts of Creative Commons licences.
COMMONS = ["BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"]


def license_templates() -> list[tuple[str, str]]:
    """``(license, text)``, one row or more per licence."""
    found = [(path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    general = dict(found)["GPL-3.0-only"]
    # The Affero licence has the wording of the General one, but for its name and a section.
    affero = general.replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General")
    found.append(("AGPL-3.0-only", affero))
    found += [(name, f"Licensed under the {title}.") for name, title in NAMES]
    for short, title, versions in GNU:
        for version in versions:
            only, later = f"{short}-{version}-only", f"{short}-{version}-or-later"
            terms = f"under the terms of the GNU {title} as published by the Free Software Foundation"
            found += [
                (only, f"Licensed under the GNU {title}, version {version}."),
                (only, f"Licensed under the {short} {version}."),
                (only, f"You can redistribute it and/or modify it {terms}, version {version} of the License."),
                (later, f"Licensed under the GNU {title}, version {version} or any later version."),
                (later, f"Licensed under the {short} {version} or later."),
                (later, f"You can redistribute it and/or modify it {terms}, either version {version} of the License, "
                        "or (at your option) any later version."),
            ]
    for parts in COMMONS:
        for version in ("2.0", "3.0", "4.0"):
            found.append((f"CC-{parts}-{version}", f"Licensed under the Creative Commons {parts} {version} International License."))
            found.append((f"CC-{parts}-{version}", f"Licensed under CC {parts} {version}."))
    return found
