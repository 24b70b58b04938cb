"""Phrases and notice templates for detecting common licenses."""

# Phrases that identify a license wherever their words appear consecutively, mapped to its label.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Excerpts from license texts and standard notices, mapped to their license labels.
LICENSE_TEMPLATES = {
    "Released under the MIT License": "mit",
    "Licensed under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "Licensed under the GNU General Public License, version 2": "gpl-2",
    "Licensed under the GNU General Public License, version 3": "gpl-3",
    "under the terms of the GNU General Public License as published by": "gpl",
    "under the terms of the GNU Lesser General Public License as published by": "lgpl",
    "under the terms of the GNU Affero General Public License as published by": "agpl",
    "Redistribution and use in source and binary forms, with or without modification": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl-2",
    "Permission to use, copy, modify, and/or distribute this software for any purpose": "isc",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "Licensed under CC BY 4.0": "cc-by",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Licensed under CC BY-ND 4.0": "cc-by-nd",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Creative Commons Attribution 4.0 International": "cc-by",
    "Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa",
    "Creative Commons Attribution-NoDerivatives 4.0 International": "cc-by-nd",
    "Creative Commons Attribution-NonCommercial 4.0 International": "cc-by-nc",
    "CC0 1.0 Universal Public Domain Dedication": "cc0",
    "All rights reserved": "all-rights-reserved",
}
