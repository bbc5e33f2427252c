"""Default templates for license scanning: license names and the standard notices their publishers recommend."""

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text and its license ``label``. Matching is word for word if ``exact``, and fuzzy otherwise."""

    label: str
    text: str
    exact: bool = False


def _gnu_notice(subject: str, name: str, version: str) -> str:
    return (
        f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the {name} "
        f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
        "any later version."
    )


NAMES = (
    Template("mit", "MIT License", exact=True),
    Template("apache", "Apache License", exact=True),
    Template("gpl", "General Public License", exact=True),
)

_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so",
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    Template("gpl", _gnu_notice("program", "GNU General Public License", "3")),
    Template(
        "lgpl", _gnu_notice("library", "GNU Lesser General Public License", "2.1")
    ),
    Template("agpl", _gnu_notice("program", "GNU Affero General Public License", "3")),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer.",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        Template(f"cc-{code}", f"Licensed under CC {code} 4.0")
        for code in _CREATIVE_COMMONS
    ),
    *(
        Template(
            f"cc-{code}",
            f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        )
        for code, name in _CREATIVE_COMMONS.items()
    ),
    Template("cc0", "CC0 1.0 Universal"),
    Template("all-rights-reserved", "All rights reserved."),
)
