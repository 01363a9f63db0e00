"""Default notice templates for license scanning."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice variant. Similar templates share a `family`; only its best matches per passage are kept."""

    license: str
    family: str
    restricted: bool
    text: str


# SPDX identifiers with a distinctive excerpt of each license's public notice. `restricted` marks terms that
# prohibit commercial use or derivative works, or that reserve all rights.
LICENSE_TEMPLATES = (
    LicenseTemplate(
        "AGPL-3.0", "GPL", False, "GNU Affero General Public License, version 3"
    ),
    LicenseTemplate(
        "AGPL-3.0",
        "GPL",
        False,
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
    ),
    LicenseTemplate(
        "Apache-2.0", "Apache", False, "under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "BSD-2-Clause",
        "BSD",
        False,
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "BSD",
        False,
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    LicenseTemplate("CC-BY-4.0", "CC", False, "CC BY 4.0"),
    LicenseTemplate(
        "CC-BY-4.0", "CC", False, "Creative Commons Attribution 4.0 International"
    ),
    LicenseTemplate("CC-BY-NC-4.0", "CC", True, "CC BY-NC 4.0"),
    LicenseTemplate(
        "CC-BY-NC-4.0",
        "CC",
        True,
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    LicenseTemplate("CC-BY-NC-ND-4.0", "CC", True, "CC BY-NC-ND 4.0"),
    LicenseTemplate("CC-BY-NC-SA-4.0", "CC", True, "CC BY-NC-SA 4.0"),
    LicenseTemplate("CC-BY-ND-4.0", "CC", True, "CC BY-ND 4.0"),
    LicenseTemplate("CC-BY-SA-4.0", "CC", False, "CC BY-SA 4.0"),
    LicenseTemplate(
        "CC-BY-SA-4.0",
        "CC",
        False,
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    LicenseTemplate("CC0-1.0", "CC", False, "CC0 1.0 Universal"),
    LicenseTemplate("GPL-2.0", "GPL", False, "GNU General Public License, version 2"),
    LicenseTemplate(
        "GPL-2.0",
        "GPL",
        False,
        "under the terms of the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License",
    ),
    LicenseTemplate("GPL-3.0", "GPL", False, "GNU General Public License, version 3"),
    LicenseTemplate(
        "GPL-3.0",
        "GPL",
        False,
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
    ),
    LicenseTemplate(
        "ISC",
        "ISC",
        False,
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "LGPL-3.0", "GPL", False, "GNU Lesser General Public License, version 3"
    ),
    LicenseTemplate(
        "LGPL-3.0",
        "GPL",
        False,
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "Reserved", True, "All rights reserved"
    ),
    LicenseTemplate("MIT", "MIT", False, "under the MIT License"),
    LicenseTemplate(
        "MIT",
        "MIT",
        False,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "MPL",
        False,
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "Unlicense",
        "Unlicense",
        False,
        "This is free and unencumbered software released into the public domain",
    ),
)
