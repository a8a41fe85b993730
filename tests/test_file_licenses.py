"""Licences of source files against a plain restatement of the rules."""

import re

import pytest

from accesslens.operators.file_licenses import TITLES, file_licenses
from accesslens.sources.tables import read_source_files


def declared(path: str, text: str) -> str | None:
    lines = re.split(r"\r?\n", text)
    tagged = next((line.split("SPDX-License-Identifier:", 1)[1] for line in lines if "SPDX-License-Identifier:" in line), None)
    if tagged is not None:
        return re.sub(r" *(\*/|-->)$", "", tagged.strip(" \t")) or None
    if re.fullmatch(r"(LICENSE|LICENCE|COPYING)(\.txt|\.md)?", path.rsplit("/", 1)[-1], re.I | re.A):
        return TITLES.get(next((line.strip(" \t") for line in lines if line.strip(" \t")), ""))
    return None


def plain(files):
    own = {key: declared(path, text) for key, path, text in files}
    covering = {}
    for key, path, _ in sorted(files, key=lambda f: (f[1].encode(), f[0])):
        if own[key] and re.fullmatch(r"(LICENSE|LICENCE|COPYING)(\.txt|\.md)?", path.rsplit("/", 1)[-1], re.I | re.A):
            covering.setdefault(path[:path.rfind("/") + 1], (own[key], path))
    for key, path, _ in files:
        above = [path[:i + 1] for i in range(len(path) - 1, -1, -1) if path[i] == "/"] + [""]
        inherited = next((covering[directory] for directory in above if directory in covering), (None, None))
        yield (key, own[key], path) if own[key] else (key, *inherited)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_files(spark, data_root, folder):
    files = read_source_files(spark, f"{data_root}/{folder}")
    found = list(map(tuple, file_licenses(files).collect()))
    assert sorted(found) == sorted(plain(list(map(tuple, files.collect()))))
    assert any(row[1] for row in found)


def test_directories_tags_and_titles(spark):
    # made-up files
    files = [
        (1, "LICENSE", "MIT License\n"), (2, "a.py", ""), (3, "lib/COPYING.txt", "\n \t\n  Apache License 2.0  \r\nmore"),
        (4, "lib/x/y.py", "x"), (5, "lib2/y.py", "x"), (6, "lib/x/LICENSE", "nothing here"), (7, "Lib/z", ""),
        (8, "lib/q.c", "/* SPDX-License-Identifier: GPL-2.0  */\n"), (9, "lib/r.c", "# SPDX-License-Identifier: \t\r\n# SPDX-License-Identifier: ISC"),
        (10, "v/licence.md", "SPDX-License-Identifier: BSD-3-Clause -->"), (11, "v/LICENSE", "Mozilla Public License 2.0"),
        (12, "v/w/", "\n" * 50_000 + "MIT License"), (13, "v/license_1", "MIT License"), (14, "", ""), (15, "u/LICENSE", "\n" * 50_000 + "MIT License")]
    found = {row[0]: row[1:] for row in file_licenses(spark.createDataFrame(files, "file_id long, path string, text string")).collect()}
    assert {key: tuple(row) for key, row in found.items()} == {key: (name, path) for key, name, path in plain(files)}
    assert found[5] == ("MIT", "LICENSE") and found[4] == ("Apache-2.0", "lib/COPYING.txt") and found[13] == ("MPL-2.0", "v/LICENSE")
