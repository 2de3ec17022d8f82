"""Archives, license notices, languages and word pieces."""

from __future__ import annotations

import hashlib
import io
import os
import random
import struct
import zipfile

import pytest
from pyspark.sql import functions as F

from layerline.llm import jobs, language, licenses
from layerline.llm.licenses import NOTICES, scan_notices
from layerline.llm.warc import archive_pages, read_archives, write_archives, zip_members
from layerline.llm.wordpiece import PieceCounter, count_tokens
from tests.llm.conftest import WORDS


class Unseekable(io.RawIOBase):
    """Takes a ZIP as a stream, as object stores do."""

    def __init__(self):
        self.data = bytearray()

    def writable(self):
        return True

    def write(self, part):
        self.data += part
        return len(part)


@pytest.mark.parametrize("comment", [b"", b"note PK\5\6 in a comment" * 9])
def test_members_are_located_in_zip_files(comment):
    for wide in (False, True):
        out = Unseekable()
        with zipfile.ZipFile(out, "w") as package:
            with package.open("a/ä.bin", "w", force_zip64=wide) as member:
                member.write(b"first" * 100)
            package.writestr("b.txt", "second", zipfile.ZIP_DEFLATED)
            package.comment = comment
        data = bytes(out.data)
        found = zip_members(io.BytesIO(data), len(data))
        assert data[found["a/ä.bin"].start:][:500] == b"first" * 100 and found["a/ä.bin"].method == 0
        assert found["b.txt"].method == zipfile.ZIP_DEFLATED


def test_zip64_directories_are_followed():
    body = b"PK\3\4" + b"\0" * 22 + struct.pack("<HH", 1, 0) + b"x" + b"hello"
    extra = struct.pack("<HHQQQ", 1, 24, 5, 5, 0)
    entry = b"PK\1\2" + b"\0" * 16 + struct.pack("<IIHHH", 2**32 - 1, 2**32 - 1, 1, len(extra), 0) + b"\0" * 8 + struct.pack("<I", 2**32 - 1) + b"x" + extra
    end64 = b"PK\6\6" + struct.pack("<QHHIIQQQQ", 44, 45, 45, 0, 0, 1, 1, len(entry), len(body))
    locator = b"PK\6\7" + struct.pack("<IQI", 0, len(body) + len(entry), 1)
    end = b"PK\5\6" + struct.pack("<HHHHIIH", 0, 0, 65535, 65535, 2**32 - 1, 2**32 - 1, 0)
    data = body + entry + end64 + locator + end
    member = zip_members(io.BytesIO(data), len(data))["x"]
    assert data[member.start:member.start + member.size] == b"hello"
    with pytest.raises(ValueError):
        zip_members(io.BytesIO(b"no archive"), 10)


def test_pages_come_back_from_their_archives(spark, tmp_path):
    large = "<p>Grüße\r\n\r\n</p>" * 80
    pages = [(1, "http://a.example/x y", "short"), (2, None, "short"), (3, "u", large), (7, "u", large), (5, "v", large), (8, "w", None), (9, "w", "z" * 999),
             (10, "w", "z" * 999), (-4, "w", "y" * 1000), (None, "w", large)]
    table = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, payload string").repartition(3)
    rows = {r.record_id: r for r in archive_pages(table).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        row = rows[f"urn:page:{'' if page_id is None else page_id}"]
        again = html == large and page_id != 7
        assert row.record_type == ("revisit" if again else "response") and row.refers_to == ("urn:page:7" if again else None)
        assert bytes(row.payload) == (b"" if again else (html or "").encode())
        assert row.payload_sha1 == hashlib.sha1((html or "").encode()).hexdigest()
    assert archive_pages(table.limit(0)).count() == 0
    records = table.select(F.col("url").alias("record_id"), F.lit("response").alias("record_type"), F.lit(None).cast("string").alias("target_uri"),
                           F.lit(None).cast("binary").alias("payload"), F.lit(None).cast("string").alias("refers_to")).where("record_id = 'u'")
    assert [bytes(r.payload) for r in read_archives(write_archives(records, str(tmp_path / "new"))).collect()] == [b"", b""]


def test_notices_are_found_inside_texts(documents):
    draw = random.Random(6)
    noise = lambda n: " ".join(draw.choice(WORDS) for _ in range(n))
    rows, expected = [], set()
    for i, (name, notice) in enumerate(NOTICES):
        for j, around in enumerate((0, 3, 90, 700)):
            rows.append((i * 10 + j, f"{noise(around)}\n{notice.upper() if j == 1 else notice} {noise(around)}", None, None))
            expected.add((i * 10 + j, name))
    long_notice = NOTICES[10][1].split()
    long_notice[14] = "somebody"
    rows += [(900, noise(60) + " " + " ".join(long_notice) + " " + noise(60), None, None), (901, " ".join(long_notice[:12]), None, None)]
    rows += [(902, None, None, None), (903, "", None, None), (904, "the MIT License", None, None), (905, noise(5000), None, None)]
    found = scan_notices(documents(rows)).collect()
    assert {(r.doc_id, r.license) for r in found} == expected | {(900, "MIT")}
    assert all(0.8 <= r.containment <= 1 for r in found) and len(found) == len(expected) + 1
    assert scan_notices(documents([])).count() == 0


def test_notices_are_found_all_over_long_texts(documents, monkeypatch):
    draw = random.Random(12)
    noise = lambda n: " ".join(draw.choice(WORDS) for _ in range(n))
    texts = {i: " ".join(f"{noise(draw.randrange(40, 90))} {notice}" for _, notice in NOTICES[i::3]) for i in range(3)}
    found = {}
    for part in (licenses.PART, 7, 100_000):
        monkeypatch.setattr(licenses, "PART", part)
        found[part] = sorted(map(tuple, scan_notices(documents([(i, text, None, None) for i, text in texts.items()])).collect()))
        assert found[part] == found[512]
    assert {(i, license) for i, license, *_ in found[512]} == {(i, license) for i in texts for license, _ in NOTICES[i::3]}


def test_versions_of_a_license_are_told_apart(documents):
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free "
           "Software Foundation; either version {} of the License, or (at your option) any later version.")
    header = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    clauses = [
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in "
        "the documentation and/or other materials provided with the distribution.",
        "3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission."]
    two, three = "\n".join([header, *clauses[:2]]), "\n".join([header, *clauses])
    cases = [
        (gnu.format("program", "General Public License", "2"), {"GPL-2.0-or-later"}), (gnu.format("program", "General Public License", "3"), {"GPL-3.0-or-later"}),
        (gnu.format("library", "Lesser General Public License", "2.1"), {"LGPL-2.1-or-later"}),
        (gnu.format("library", "Lesser General Public License", "3"), {"LGPL-3.0-or-later"}),
        (gnu.format("program", "Affero General Public License", "3"), {"AGPL-3.0-or-later"}), (gnu.format("program", "General Public License", "7"), set()),
        ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0-only"}),
        (two, {"BSD-2-Clause"}), (three, {"BSD-3-Clause"}), (header, {"LicenseRef-BSD"}), (f"{three}\n{' '.join(WORDS)}\n{two}", {"BSD-2-Clause", "BSD-3-Clause"}),
        ("Released under the MIT License. Licensed under the Apache License, Version 2.0.", {"MIT", "Apache-2.0"}),
        ("// SPDX-License-Identifier: MIT", {"MIT"}), ("SPDX-License-Identifier: MIT-0", {"MIT-0"}), ("# SPDX-License-Identifier: GPL-2.0-or-later", {"GPL-2.0-or-later"}),
        ("Licensed under the MIT license.", {"MIT"}), ("This project is licensed under the MIT License - see the LICENSE file", {"MIT"}),
        ("It is licensed under the Apache License 2.0", {"Apache-2.0"})]
    found = {i: set() for i in range(len(cases))}
    for row in scan_notices(documents([(i, f"{' '.join(WORDS)}\n{text}\n{' '.join(WORDS)}", None, None) for i, (text, _) in enumerate(cases)])).collect():
        found[row.doc_id].add(row.license)
    assert found == {i: names for i, (_, names) in enumerate(cases)}


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, sf001).join(docs, "doc_id").where("held_out").collect()
    assert len(found) > 200 and sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)


def test_texts_without_letters_have_no_language(documents):
    rows = [(1, "the house and the garden", "en", None), (2, "das Haus und der Garten", "de", None), (3, None, "en", None), (4, "12 34 !?", "en", None), (5, "", None, None),
            (6, "Der Hund und das Pferd", None, None), (None, "x", None, None), (7, "the " * 60000, None, None)]
    table = documents(rows)
    found = {r.doc_id: r for r in language.identify_languages(table, language.learn_profiles(table)).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 5, 6, 7)] == ["en", "de", "und", "und", "und", "de", "en"]
    assert all(0 <= r.score <= 1 for r in found.values()) and found[3].score == 0
    nothing = language.learn_profiles(documents([]))
    assert {r.lang_pred for r in language.identify_languages(table, nothing).collect()} == {"und"}


def test_piece_counts_equal_greedy_matching(spark, documents):
    draw = random.Random(8)
    letters = "abcé"
    pieces = {"".join(draw.choice(letters) for _ in range(draw.randrange(1, 6))) for _ in range(60)}
    vocabulary = sorted(pieces)[::2] + ["##" + p for p in sorted(pieces)[1::2]] + ["##a", "##b", "a"]

    def greedy(word):
        start, count, known = 0, 0, set(vocabulary)
        while start < len(word):
            prefix = "##" if start else ""
            end = next((e for e in range(len(word), start, -1) if prefix + word[start:e] in known), None)
            if end is None:
                return -1
            start, count = end, count + 1
        return count

    counter = PieceCounter(vocabulary)
    words = ["".join(draw.choice(letters) for _ in range(draw.randrange(1, 14))) for _ in range(4000)]
    assert [counter.count(w) for w in words] == [greedy(w) for w in words] and {-1} < {greedy(w) for w in words}
    rows = [(1, " ".join(words), None, None), (2, None, None, None), (3, " \n ", None, None), (4, "a" * 100_000, None, None)]
    found = {r.doc_id: tuple(r)[1:] for r in count_tokens(documents(rows), vocabulary).collect()}
    counts = [greedy(w) for w in words]
    assert found[1] == (4000, sum(abs(c) for c in counts), counts.count(-1)) and found[2] == found[3] == (0, 0, 0) and found[4][0] == 1


def test_piece_counts_equal_those_of_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    pieces = jobs.wordpiece.sentencepiece_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = tokenizers.models.WordPiece({p: i for i, p in enumerate(dict.fromkeys(["[UNK]", *pieces]))}, unk_token="[UNK]", max_input_chars_per_word=1000)
    counter = PieceCounter(pieces)
    for word in ["straightforwardly,", "Donaudampfschiff", "naïve", "x", "東京", "…!?", "internationalisation" * 5, "2024", "ñandú", "ß"]:
        assert counter.count("▁" + word) == len(model.tokenize("▁" + word))
        assert abs(counter.count(word)) == len(model.tokenize(word))


def test_every_letter_counts_with_a_sentencepiece_model(documents):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    words = ["2024", "ñ", "東京", "12🦩3", "\U00013000", "a\U00013000\U00013000b", "<0x41>", "▂▁▃"]
    table = documents([(i, word, None, None) for i, word in enumerate(words)])
    found = {r.doc_id: (r.n_tokens, r.n_unknown) for r in count_tokens(table, jobs.wordpiece.sentencepiece_vocabulary(path), start="▁").collect()}
    assert found == {i: (len(model.encode(word)), 0) for i, word in enumerate(words)}
