"""Default notice templates for licence scanning."""

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """The standard wording of a licence notice and the key phrases a passage must contain to match it.

    If ``key_phrases`` is empty, the full wording is required. Matching ignores case and punctuation.
    """

    label: str
    wording: str
    key_phrases: Sequence[str] = ()


def _build_gnu_template(label: str, name: str, version: str) -> Template:
    wording = (
        f"is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published "
        f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later "
        "version."
    )
    return Template(label, wording, (f"GNU {name}", f"version {version}"))


# Names used to refer to each licence in free text, keyed by label.
_LICENCE_NAMES = {
    "agpl-3": ("GNU Affero General Public License, version 3", "AGPL-3.0", "AGPLv3"),
    "all-rights-reserved": ("All rights reserved",),
    "apache-2": (
        "Apache License, Version 2",
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd-2": ("BSD 2-Clause",),
    "bsd-3": ("BSD 3-Clause",),
    "cc-by": ("CC BY 3.0", "CC BY 4.0", "Creative Commons Attribution 4.0"),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": ("CC0 1.0",),
    "gpl-2": ("GNU General Public License, version 2", "GPL-2.0", "GPLv2"),
    "gpl-3": ("GNU General Public License, version 3", "GPL-3.0", "GPLv3"),
    "lgpl-2.1": ("GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
    "lgpl-3": ("GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPLv3"),
    "mit": ("under the MIT License", "SPDX-License-Identifier: MIT"),
    "mpl-2": ("Mozilla Public License, version 2", "MPL-2.0"),
}

# Standard notices, either in full or reduced to their distinguishing sentence.
_NOTICE_TEMPLATES = (
    _build_gnu_template("agpl-3", "Affero General Public License", "3"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright notice",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "bsd-3",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
        ("endorse or promote products",),
    ),
    _build_gnu_template("gpl-2", "General Public License", "2"),
    _build_gnu_template("gpl-3", "General Public License", "3"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("with or without fee", "hereby granted"),
    ),
    _build_gnu_template("lgpl-2.1", "Lesser General Public License", "2.1"),
    _build_gnu_template("lgpl-3", "Lesser General Public License", "3"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
        ("hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        ("unencumbered software", "public domain"),
    ),
)

STANDARD_TEMPLATES = (
    *(
        Template(label, name)
        for label, names in _LICENCE_NAMES.items()
        for name in names
    ),
    *_NOTICE_TEMPLATES,
)
