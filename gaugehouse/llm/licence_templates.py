"""Text templates for licence detection, keyed by SPDX identifier."""

PROPRIETARY = "LicenseRef-All-Rights-Reserved"

# Format strings for notices that refer to a licence by name.
_NOTICES = (
    "{}",
    "Licensed under the {}",
    "This work is licensed under the {}",
    "Released under the {}",
)

# Common names for each licence.
_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 Public Domain Dedication"],
    "Unlicense": ["Unlicense"],
}

# GNU licence names and versions, and the standard header they all recommend.
_GNU = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published "
    "by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)

# Creative Commons licence codes and their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Distinctive sentences that identify a licence's full text or standard header.
_SENTENCES = {
    PROPRIETARY: "All rights reserved.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License."
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:"
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def standard_templates() -> list[tuple[str, str]]:
    """Return the built-in (licence identifier, template text) pairs."""
    names_by_licence = dict(_NAMES)
    templates = list(_SENTENCES.items())
    templates.append(("BSD-3-Clause", _SENTENCES["BSD-2-Clause"]))
    for code, (name, versions) in _GNU.items():
        for version in versions:
            licence = f"{code}-{float(version)}"
            names_by_licence[licence] = [
                f"{name}, version {version}",
                f"{code} v{version} License",
                f"{code}v{version} License",
            ]
            templates.append((licence, _GNU_HEADER.format(name, version)))
    for code, name in _CREATIVE_COMMONS.items():
        names_by_licence[f"CC-{code}-4.0"] = [
            f"CC {code} 4.0",
            f"Creative Commons {name} 4.0 International License",
        ]
    for licence, names in names_by_licence.items():
        templates.append((licence, f"SPDX-License-Identifier: {licence}"))
        templates += [
            (licence, notice.format(name)) for name in names for notice in _NOTICES
        ]
    return templates
