"""Text templates for licence detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A passage that identifies the licence `label`.

    Square brackets in `text` mark required phrases, which must match word for word. `strength`,
    at most 1, is the confidence that a fully matching file is under that licence.
    """

    label: str
    text: str
    strength: float = 1.0


# Licence names alone are weak evidence, since a document may only be mentioning them.
NAME_TEMPLATES = (
    Template("gpl", "[GNU General Public License]", 0.5),
    Template("apache", "[Apache License]", 0.5),
    Template("cc-by", "[CC BY]", 0.5),
    Template("mit", "[MIT License]", 0.5),
)

# Standard one-line notices and distinctive sentences from the published licence texts.
NOTICE_TEMPLATES = (
    Template("gpl-2.0", "licensed under the [GNU General Public License, version 2]"),
    Template("gpl-3.0", "licensed under the [GNU General Public License, version 3]"),
    *(
        Template(
            f"gpl-{version}.0",
            "under the terms of the [GNU General Public License] as published by the"
            f" Free Software Foundation, either [version {version}] of the License",
        )
        for version in (2, 3)
    ),
    Template("lgpl", "of the [GNU Lesser General Public License]"),
    Template("agpl", "of the [GNU Affero General Public License]"),
    Template("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    Template(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    Template("mit", "released under the [MIT License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification,"
        " [are permitted] provided that the following conditions are met",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose"
        " [with or without fee] is hereby granted",
    ),
    Template(
        "unlicense",
        "[free and unencumbered] software released into the [public domain]",
    ),
    Template("cc0", "[CC0 1.0] Universal"),
    Template(
        "cc-by",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    Template("cc-by-nc", "under [CC BY-NC]"),
    Template("cc-by-nd", "under [CC BY-ND]"),
    Template("cc-by-sa", "under [CC BY-SA]"),
    Template("cc-by-nc", "under a [Creative Commons Attribution-NonCommercial]"),
    Template("cc-by-sa", "under a [Creative Commons Attribution-ShareAlike]"),
    Template("all-rights-reserved", "[All rights reserved]", 0.8),
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES
