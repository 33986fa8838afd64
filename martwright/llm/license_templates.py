"""Templates for license detection: standard notices and common short forms."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license's wording and the key phrases from it that a text must contain verbatim.

    Without key phrases, the entire wording must match. Matching ignores case and punctuation.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Short forms whose positions are included in the license report.
CORE_PHRASES = (
    Template("mit", "under the MIT License"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Other short forms.
PHRASES = (
    Template("agpl-3", "GNU Affero General Public License, version 3"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd-2-clause", "SPDX-License-Identifier: BSD-2-Clause"),
    Template("bsd-3-clause", "SPDX-License-Identifier: BSD-3-Clause"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    Template("mit", "SPDX-License-Identifier: MIT"),
)


def _gnu_notice(label: str, name: str, version: str) -> Template:
    return Template(
        label,
        "is free software: you can redistribute it and/or modify it under the terms of the"
        f" {name} as published by the Free Software Foundation, either version {version} of the"
        " License, or (at your option) any later version.",
        (name, f"version {version} of the License"),
    )


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met: Redistributions of source code"
    " must retain the above copyright notice, this list of conditions and the following"
    " disclaimer. Redistributions in binary form must reproduce the above copyright notice, this"
    " list of conditions and the following disclaimer in the documentation and/or other materials"
    " provided with the distribution."
)

# Each license's grant clause, or the standard header it asks authors to include.
NOTICES = (
    _gnu_notice("agpl-3", "GNU Affero General Public License", "3"),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
        ("Apache License", "except in compliance"),
    ),
    Template(
        "bsd-2-clause",
        f"{_BSD_CONDITIONS} This software is provided by the copyright holders and contributors",
        (
            "in source and binary forms",
            "with the distribution. This software is provided",
        ),
    ),
    Template(
        "bsd-3-clause",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its"
        " contributors may be used to endorse or promote products derived from this software"
        " without specific prior written permission.",
        ("in source and binary forms", "endorse or promote products"),
    ),
    _gnu_notice("gpl-2", "GNU General Public License", "2"),
    _gnu_notice("gpl-3", "GNU General Public License", "3"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
        ("with or without fee is hereby granted", "appear in all copies"),
    ),
    _gnu_notice("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    _gnu_notice("lgpl-3", "GNU Lesser General Public License", "3"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("is hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
        ("2.0", "Mozilla Public License"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to"
        " copy, modify, publish, use, compile, sell, or distribute this software",
        ("released into the public domain",),
    ),
)

TEMPLATES = CORE_PHRASES + PHRASES + NOTICES
