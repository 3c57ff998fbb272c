"""Reference notices for common licenses, in their official or customary wording."""

from typing import NamedTuple


class LicenseNotice(NamedTuple):
    """`marker` is the substring of `text` that distinguishes it from similar notices. It must match exactly."""

    label: str
    marker: str
    text: str


# Phrases that identify a license anywhere in a document, mapped to their labels.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Creative Commons license abbreviations, mapped to their full names.
_CREATIVE_COMMONS_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# GNU license labels, mapped to their full names.
_GNU_LICENSE_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}


def _build_creative_commons_notices(
    abbreviation: str, full_name: str
) -> list[LicenseNotice]:
    label = f"cc-{abbreviation.lower()}"
    name = f"Creative Commons {full_name} 4.0"
    return [
        LicenseNotice(
            label, f"CC {abbreviation} 4.0", f"Licensed under CC {abbreviation} 4.0"
        ),
        LicenseNotice(
            label, name, f"This work is licensed under a {name} International License"
        ),
    ]


def _build_gnu_notices(label: str, name: str) -> list[LicenseNotice]:
    grant = (
        f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published by"
        " the Free Software Foundation, either version 3 of the License, or (at your option) any later version"
    )
    return [
        LicenseNotice(label, name, f"licensed under the {name}, version 3"),
        LicenseNotice(label, name, grant),
    ]


LICENSE_NOTICES = (
    LicenseNotice("mit", "MIT", "Released under the MIT License"),
    LicenseNotice("mit", "MIT", "Licensed under the MIT License"),
    LicenseNotice(
        "mit",
        "without restriction",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software",
    ),
    LicenseNotice("apache", "Apache", "Licensed under the Apache License, Version 2.0"),
    LicenseNotice(
        "apache",
        "distributed under the License",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    ),
    LicenseNotice(
        "bsd",
        "source and binary forms",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    LicenseNotice(
        "isc",
        "with or without fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    LicenseNotice(
        "mpl",
        "Mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseNotice(
        "unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseNotice("cc0", "CC0", "CC0 1.0 Universal"),
    LicenseNotice("all-rights-reserved", "All rights reserved", "All rights reserved"),
    *(
        notice
        for label, name in _GNU_LICENSE_NAMES.items()
        for notice in _build_gnu_notices(label, name)
    ),
    *(
        notice
        for abbr, name in _CREATIVE_COMMONS_NAMES.items()
        for notice in _build_creative_commons_notices(abbr, name)
    ),
)
