"""Default notice templates for the license scan.

Each template pairs an SPDX identifier with a standard notice or an excerpt of the license's public text.
``[[...]]`` marks phrases that distinguish it from related licenses and are required for a match. If a
notice does not specify the version, or whether later versions apply, its identifier omits that suffix.
"""

_BSD_BINARY_CLAUSE = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
    "and the following disclaimer in the documentation and/or other materials provided with the"
)

_SINGLE_NOTICES = (
    *(
        ("MIT", f"{verb} under the [[MIT]] License.")
        for verb in ("Released", "Licensed", "Distributed")
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("MIT-0", "MIT No Attribution"),
    (
        "BSD-2-Clause",
        f"{_BSD_BINARY_CLAUSE} [[distribution. This]] software is provided by",
    ),
    (
        "BSD-3-Clause",
        f"{_BSD_BINARY_CLAUSE} distribution. 3. Neither the name of the copyright holder nor the names "
        "of its contributors may be used to [[endorse or promote]] products derived from this software "
        "without specific prior written permission. This software is provided by",
    ),
    (
        "BSD-4-Clause",
        f"{_BSD_BINARY_CLAUSE} distribution. 3. All [[advertising materials]] mentioning features or use "
        "of this software must display the following acknowledgement: This product includes software",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, [[provided that]] the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    (
        "Apache-2.0",
        'Licensed under the [[Apache]] License, [[Version 2.0]] (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)

# Notices that end in one of these versions, as (license family, notice prefix, version label).
_VERSIONS = ("1.0", "1.1", "2.0")
_VERSIONED_NOTICES = (
    ("Apache", "Licensed under the [[Apache]] License", "Version"),
    (
        "MPL",
        "This Source Code Form is subject to the terms of the [[Mozilla]] Public License",
        "v.",
    ),
    (
        "MPL",
        "The contents of this file are subject to the [[Mozilla]] Public License",
        "Version",
    ),
)

# GNU licenses, as (license family, variant, version, date in the title).
_GNU_LICENSES = (
    ("GPL", "General", "1", "February 1989"),
    ("GPL", "General", "2", "June 1991"),
    ("GPL", "General", "3", "29 June 2007"),
    ("LGPL", "Library General", "2", "June 1991"),
    ("LGPL", "Lesser General", "2.1", "February 1999"),
    ("LGPL", "Lesser General", "3", "29 June 2007"),
    ("AGPL", "Affero General", "3", "19 November 2007"),
)

# Creative Commons license titles, keyed by license code.
_CREATIVE_COMMONS_TITLES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _build_gnu_notices(
    family: str, variant: str, version_number: str, date: str
) -> list[tuple[str, str]]:
    license_id = f"{family}-{float(version_number)}"
    title = f"[[GNU {variant}]] Public License"
    version = f"[[version {version_number}]]"
    fsf_clause = "as published by the Free Software Foundation"
    version_clauses = (
        f"either {version} of the License",
        f"either {version}",
        f"{version} of the License",
    )
    or_later_clauses = (
        "or later",
        "or any later version",
        "or (at your option) any later version",
    )
    return [
        (family, f"[[Licensed under]] the {title}"),
        (family, f"[[under the terms]] of the {title}"),
        (license_id, f"{title} {version}, [[{date}]]"),
        (f"{license_id}-only", f"Licensed under the {title}, {version}."),
        (
            f"{license_id}-only",
            f"under the terms of the {title} {version} [[{fsf_clause}]].",
        ),
        (
            f"{license_id}-only",
            f"under the terms of the {title} [[{fsf_clause}; version {version_number}]].",
        ),
        *(
            (
                f"{license_id}-or-later",
                f"Licensed under the {title}, {version} [[{clause}]].",
            )
            for clause in or_later_clauses
        ),
        *(
            (
                f"{license_id}-or-later",
                f"under the terms of the {title} {version} [[{clause}]].",
            )
            for clause in or_later_clauses
        ),
        *(
            (
                f"{license_id}-or-later",
                f"you can redistribute it and/or modify it under the terms of the {title} {fsf_clause}, "
                f"{version_clause}, or (at your option) any [[later version]].",
            )
            for version_clause in version_clauses
        ),
    ]


def _build_all_notices() -> list[tuple[str, str]]:
    notices = list(_SINGLE_NOTICES)
    for family, prefix, version_label in _VERSIONED_NOTICES:
        notices += [
            (family, prefix),
            *(
                (f"{family}-{v}", f"{prefix}, [[{version_label} {v}]].")
                for v in _VERSIONS
            ),
        ]
    for gnu_license in _GNU_LICENSES:
        notices += _build_gnu_notices(*gnu_license)
    for code, title in _CREATIVE_COMMONS_TITLES.items():
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            license_id = f"CC-{code}-{version}"
            notices.append((license_id, f"Licensed under [[CC {code} {version}]]."))
            notices.append(
                (license_id, f"Creative [[Commons {title} {version}]] {scope}")
            )
    return notices + [
        (license_id, f"SPDX-License-[[Identifier: {license_id}]]")
        for license_id, _ in notices
    ]


TEMPLATES = tuple(dict.fromkeys(_build_all_notices()))
