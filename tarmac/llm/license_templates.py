"""Licence wordings as templates, and short phrases that name a licence.

Markup: what stands between ``<<beginOptional>>`` and ``<<endOptional>>`` may be missing, and
``<<var;...>>`` stands for any words, up to ``tarmac.llm.licenses.REPLACED`` of them. Everything else is
mandatory. Case and punctuation don't count.
"""

#: Phrases that name a licence, with their labels.
PHRASES = {
    "gpl": "GNU General Public License",
    "apache": "Apache License",
    "cc-by": "CC BY",
    "mit": "MIT License",
}

#: Licence texts and notices by label. Several wordings may share a label.
TEMPLATES = [
    (
        "gpl-3.0",
        """licensed under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License,
        <<beginOptional>>either<<endOptional>> version 3""",
    ),
    (
        "gpl-2.0",
        """licensed under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License,
        <<beginOptional>>either<<endOptional>> version 2""",
    ),
    (
        "gpl-3.0",
        """free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or
        <<beginOptional>>(at your option)<<endOptional>> any later version""",
    ),
    (
        "gpl-2.0",
        """free software; you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation; either version 2 of the License, or
        <<beginOptional>>(at your option)<<endOptional>> any later version""",
    ),
    ("apache-2.0", "licensed under the Apache License, Version 2.0"),
    ("cc-by-4.0", "licensed under <<beginOptional>>a<<endOptional>> CC BY 4.0"),
    ("cc-by-nc-4.0", "licensed under <<beginOptional>>a<<endOptional>> CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "licensed under <<beginOptional>>a<<endOptional>> CC BY-SA 4.0"),
    (
        "cc-by-4.0",
        """licensed under <<beginOptional>>a<<endOptional>> Creative Commons Attribution 4.0
        International <<beginOptional>>Public<<endOptional>> License""",
    ),
    ("mit-notice", "released under the MIT License"),
    (
        "mit-text",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name=software;original=this software and associated documentation files (the "Software")>>, to deal in
        <<var;name=work;original=the Software>> without restriction, including without limitation the rights to use,
        copy, modify, merge, publish, distribute, sublicense, and/or sell copies of <<var;name=work>>, and to permit
        persons to whom <<var;name=work>> is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice
        <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial
        portions of <<var;name=work>>.""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source code must
        retain the above copyright notice, this list of conditions and the following disclaimer.
        <<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided with
        the distribution.""",
    ),
    (
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
]
