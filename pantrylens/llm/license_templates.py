"""Text templates matched by the license scan."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A uniquely named text template and the label of the license it identifies."""

    name: str
    label: str
    text: str


# Names of the three most common licenses.
BASE_PHRASES = (
    LicenseTemplate("mit-name", "mit", "MIT License"),
    LicenseTemplate("apache-name", "apache", "Apache License"),
    LicenseTemplate("gpl-name", "gpl", "General Public License"),
)

# Short phrases for other license terms, and the standard notices that licenses ask users to include.
NOTICES = (
    LicenseTemplate("reserved", "all-rights-reserved", "All rights reserved"),
    LicenseTemplate("cc-by-short", "cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-nc-short", "cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd-short", "cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa-short", "cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-name", "cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate(
        "cc-by-nc-name", "cc-by-nc", "Creative Commons Attribution-NonCommercial"
    ),
    LicenseTemplate(
        "cc-by-sa-name", "cc-by-sa", "Creative Commons Attribution-ShareAlike"
    ),
    LicenseTemplate("cc0-name", "cc0", "CC0 1.0 Universal"),
    LicenseTemplate("agpl-name", "agpl", "Affero General Public License"),
    LicenseTemplate("lgpl-name", "lgpl", "Lesser General Public License"),
    LicenseTemplate(
        "mit-grant",
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions""",
    ),
    LicenseTemplate(
        "apache-notice",
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    LicenseTemplate(
        "gpl-notice",
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    ),
    LicenseTemplate(
        "bsd-grant",
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
    ),
    LicenseTemplate(
        "isc-grant",
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    LicenseTemplate(
        "mpl-notice",
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    LicenseTemplate(
        "unlicense-grant",
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES
