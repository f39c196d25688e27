"""Default notice templates for license scanning. Licenses are named by their SPDX identifiers."""

# License family -> SPDX identifier -> names used in one-line notices.
_LICENSE_NAMES = {
    "Apache": {
        "Apache-2.0": [
            "the Apache License, Version 2.0",
            "the Apache License 2.0",
            "the Apache 2.0 License",
        ]
    },
    "BSD": {
        f"BSD-{clauses}-Clause": [f"the BSD {clauses}-Clause License"]
        for clauses in (2, 3)
    },
    "CC": {
        f"CC-{terms}-4.0": [
            f"CC {terms} 4.0",
            f"a Creative Commons {full_name} 4.0 International License",
        ]
        for terms, full_name in {
            "BY": "Attribution",
            "BY-SA": "Attribution-ShareAlike",
            "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
        }.items()
    },
    "GPL": {
        f"GPL-{version}.0": [f"the GNU General Public License, version {version}"]
        for version in (2, 3)
    },
    "AGPL": {"AGPL-3.0": ["the GNU Affero General Public License, version 3"]},
    "LGPL": {
        "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
        "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    },
    "MIT": {"MIT": ["the MIT License"]},
    "MPL": {"MPL-2.0": ["the Mozilla Public License 2.0"]},
}
_VERBS = ("Licensed", "Released", "Distributed")

# Standard license boilerplate, used verbatim as templates.
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:"
)
_GPL_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
    "option) any later version."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_MPL_NOTICE = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

TEMPLATES = [
    *(
        (family, spdx_id, f"{verb} under {name}.")
        for family, licenses in _LICENSE_NAMES.items()
        for spdx_id, names in licenses.items()
        for name in names
        for verb in _VERBS
    ),
    ("BSD", "LicenseRef-BSD-Style", _BSD_GRANT),
    ("GPL", "GPL-2.0", _GPL_GRANT.format(2)),
    ("GPL", "GPL-3.0", _GPL_GRANT.format(3)),
    ("ISC", "ISC", _ISC_GRANT),
    ("MIT", "MIT", _MIT_GRANT),
    ("MPL", "MPL-2.0", _MPL_NOTICE),
    ("Proprietary", "LicenseRef-All-Rights-Reserved", "All rights reserved."),
    (
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]
"""License templates as (family, license, text) tuples."""
