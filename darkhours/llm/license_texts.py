"""Default templates for license scanning."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """License text with its label and similarity threshold, where 1 requires an exact match."""

    label: str
    text: str
    min_similarity: float = 0.75


# Short phrases that identify a license wherever they appear verbatim.
KEY_PHRASES = (
    LicenseTemplate("mit", "under the mit license", 1.0),
    LicenseTemplate("apache-2", "apache license version 2", 1.0),
    LicenseTemplate("cc-by-nc", "cc by nc", 1.0),
)

# Names of widely used public licenses and the opening words of their standard notices.
NOTICES = (
    LicenseTemplate("all-rights-reserved", "all rights reserved", 1.0),
    LicenseTemplate("cc-by-sa", "cc by sa", 1.0),
    LicenseTemplate("cc-by-sa", "creative commons attribution sharealike", 1.0),
    LicenseTemplate("cc-by-nc", "creative commons attribution noncommercial", 1.0),
    LicenseTemplate("cc-by", "creative commons attribution 4.0 international", 1.0),
    LicenseTemplate("cc0", "cc0 1.0 universal", 1.0),
    LicenseTemplate("gpl-2", "gnu general public license version 2", 1.0),
    LicenseTemplate("gpl-3", "gnu general public license version 3", 1.0),
    LicenseTemplate("lgpl", "gnu lesser general public license", 1.0),
    LicenseTemplate("agpl", "gnu affero general public license", 1.0),
    LicenseTemplate(
        "gnu-notice",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
