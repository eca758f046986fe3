"""Labelled templates for common licence notices, in the markup that ``licenses`` compiles."""

# Phrases that indicate a licence anywhere in a text.
BASE_PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

_OPTIONAL_THE = "<<beginOptional>>the<<endOptional>>"
_OPTIONAL_TERMS = f"<<beginOptional>>the terms of<<endOptional>> {_OPTIONAL_THE}"
_LICENSED_UNDER = "<<var;name=verb;match=licensed|licenced|released|distributed|available|published>> under"
_LICENSE = "<<var;name=spelling;match=license|licence>>"
_OPTIONAL_VERSION = "<<beginOptional>>version<<endOptional>>"

# Standard notices and the opening grant clauses of public licences.
NOTICES = (
    ("agpl", f"GNU Affero General Public {_LICENSE}"),
    (
        "apache-2.0",
        f"<<beginOptional>>{_LICENSED_UNDER} {_OPTIONAL_TERMS}<<endOptional>> Apache {_LICENSE}, {_OPTIONAL_VERSION} 2.0",
    ),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    (
        "bsd-3-clause",
        "Neither the <<var;name=plural;match=name|names>> of <<var;name=holder;words=1-12>> nor the names of "
        "<<var;name=whose;words=1-3>> contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission",
    ),
    (
        "cc-by",
        f"Creative Commons Attribution <<var;name=variant;words=0-8>> {_LICENSE}",
    ),
    (
        "cc-by-nc",
        f"<<beginOptional>>{_LICENSED_UNDER}<<endOptional>> CC BY-NC <<beginOptional>>4.0<<endOptional>>",
    ),
    (
        "cc-by-nd",
        "CC BY <<beginOptional>>NC<<endOptional>> ND <<beginOptional>>4.0<<endOptional>>",
    ),
    (
        "cc-by-sa",
        "CC BY <<beginOptional>>NC<<endOptional>> SA <<beginOptional>>4.0<<endOptional>>",
    ),
    ("cc0", "CC0 1.0 <<beginOptional>>Universal<<endOptional>>"),
    (
        "gpl-2.0",
        f"GNU General Public {_LICENSE} <<beginOptional>>as published by the Free Software Foundation; "
        "<<beginOptional>>either<<endOptional>><<endOptional>> <<var;name=version;match=version 2|v2>>",
    ),
    (
        "gpl-3.0",
        f"GNU General Public {_LICENSE} <<beginOptional>>as published by the Free Software Foundation, "
        "<<beginOptional>>either<<endOptional>><<endOptional>> <<var;name=version;match=version 3|v3>>",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and <<beginOptional>>/or<<endOptional>> distribute this software for "
        "any purpose with or without fee is hereby granted",
    ),
    ("lgpl", f"GNU <<var;name=kind;match=Lesser|Library>> General Public {_LICENSE}"),
    ("mit", f"{_LICENSED_UNDER} {_OPTIONAL_TERMS} MIT {_LICENSE}"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of "
        "<<var;name=work;words=1-12>>, to deal in the <<var;name=noun;words=1-2>> without restriction",
    ),
    (
        "mpl-2.0",
        f"Mozilla Public {_LICENSE}, <<var;name=version;match=v.|version|>> 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES
