"""Operators on texts against plain versions of the same rules; all texts are made up for the tests."""

import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from ledgerloom.llm import bpe, decontaminate, license_scan, personal_data, simhash, token_file
from ledgerloom.sources.tables import work_folder

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "\n\n", "a", "don't we'll 's 't x''s", "aaaa" * 900, "É漢字 😀\t ٣٤", "<|endoftext|>", "\x00 b", "one two"]


def texts(seed: int, n: int = 120) -> list[str | None]:
    rng = random.Random(seed)
    words = ["the", "The", "cat", "sat", "on", "mat,", "it's", "ünder", "77", "a\nb", "MIT", "License", "apache", "general", "public"]
    return ODD + [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(n)]


def frame(spark, rows: list[str | None]):
    """Documents with a column that no operator may trip over, and one repeated row."""
    data = [(i, t, "x") for i, t in enumerate(rows)]
    return spark.createDataFrame(data + data[-1:], "doc_id long, text string, n_words string").repartition(3)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(bpe.default_path("byte_bpe_multi_50k.tiktoken"))


def test_bpe_equals_plain_encoding_and_decodes(spark, ranks):
    rows = texts(1)
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(ranks)}, special_tokens={})
    got = bpe.decode_documents(bpe.encode_documents(frame(spark, rows), ranks), ranks).collect()
    assert len(got) == len(rows) + 1
    for row in got:
        text = rows[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_token_folder_round_trip(spark):
    rows = texts(2)
    path = bpe.default_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    folder = f"{work_folder(spark)}/tokens"
    with open(path, encoding="utf-8") as file:
        token_file.write_tokens(frame(spark, rows), file.read(), folder)
    start = 0
    for row, i in zip(token_file.read_tokens(spark, folder).orderBy("doc_id", "start").collect(),
                      [*range(len(rows)), len(rows) - 1]):
        ids = tokenizer.encode(rows[i] or "", add_special_tokens=False).ids + [0]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (i, start, ids)
        start += len(ids)


def test_token_folder_keeps_missing_and_large_ids(spark):
    docs = spark.createDataFrame([(None, "b"), (2 ** 60 + 1, "a"), (0, "c"), (None, "a")], "doc_id long, text string").coalesce(1)
    folder = f"{work_folder(spark)}/tokens"
    with open(bpe.default_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        token_file.write_tokens(docs, file.read(), folder)
    got = token_file.read_tokens(spark, folder).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [None, None, 0, 2 ** 60 + 1]


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55])
    assert token_file.code_lengths(counts, 18).tolist() == [9, 9, 8, 7, 6, 5, 4, 3, 2, 1]
    limited = token_file.code_lengths(counts, 4)
    assert limited.max() == 4 and (0.5 ** limited).sum() == 1


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark):
    long = " ".join(f"w{i}" for i in range(600))
    rows = texts(3, 60) + [long, long + " w600", long.replace("w300 ", ""), long.upper()]
    prints = [plain_simhash(t) for t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    got = simhash.near_duplicates(frame(spark, rows)).collect()
    assert len(got) == len(rows) + 1
    assert {(r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in got} == \
        {(i, p, g) for i, (p, g) in enumerate(zip(prints, group))}


def test_tree_finds_all_within_radius():
    rng = random.Random(4)
    items = [rng.getrandbits(8) for _ in range(200)]
    tree = simhash.BKTree()
    for item in items:
        tree.add(item)
    for item in items:
        assert sorted(tree.within(item, 2)) == [i for i, other in enumerate(items) if (item ^ other).bit_count() <= 2]


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_overlap_equals_all_windows(spark):
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(40)]
    items = [(1, " ".join(passage)), (2, "Short, item"), (3, None), (4, "..."), (2, "Short, item"), (10, " ".join(passage[5:22]))]
    rows = texts(5, 40) + [" ".join(rng.choices("abc", k=rng.randrange(9)) + passage[i: i + n] + ["short", "item"][: n % 3])
                           for i in range(0, 30, 3) for n in (9, 10, 11, 25)]
    windows: dict[tuple, set] = {}
    for item, text in items:
        found = words(text)
        size = min(10, len(found))
        for k in range(len(found) - size + 1 if size else 0):
            windows.setdefault(tuple(found[k: k + size]), set()).add(str(item))
    got = decontaminate.benchmark_overlap(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    for row in got.collect():
        found, hit, hit_items = words(rows[row["doc_id"]]), set(), set()
        for window, owners in windows.items():
            for k in range(len(found) - len(window) + 1):
                if tuple(found[k: k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    hit_items |= owners
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(found), len(hit), sorted(hit_items))


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1]))
            if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")) or \
                    kind == "card" and 14 <= len(digits) <= 19 and total % 10 == 0 or \
                    kind == "phone" and 10 <= len(digits) <= 15:
                out.append((kind, m.start(), m.end()))
    return sorted(out, key=lambda s: (s[1], list(PATTERNS).index(s[0])))


def test_personal_data_equals_patterns():
    rng = random.Random(6)
    for signs in ("a1@.b-+ ", "0123.2 5-+()", "1.+", "12 -0٣é+", "4 1-"):
        for _ in range(4000):
            text = "".join(rng.choices(signs, k=rng.randrange(50)))
            assert [s for s in personal_data.find_spans(text) if s[0] in PATTERNS] == plain_spans(text), text


def test_masking_keeps_other_columns(spark):
    # Made-up contact data and a made-up credential.
    rows = [None, "", "é mail a.b@example.org or +1 (555) 010-9999 now", 'token = "0a1b2c3d4e"', "https://me:pw@example.org/x"]
    got = {r["doc_id"]: r for r in personal_data.mask_personal_data(frame(spark, rows)).collect()}
    assert [got[i]["text"] for i in range(5)] == [None, "", "é mail [EMAIL] or [PHONE] now", 'token = "[ACCOUNT]"',
                                                  "https://[ADDRESS]@example.org/x".replace("[ADDRESS]@example.org", "me:[EMAIL]")]
    assert got[2]["n_words"] == "x"


def test_identifiers_after_linking_words():
    # Made-up identifiers.
    for cue, identifier in (("account number: ", "12345678"), ("account no. ", "12345678"), ("Account No.", "12345678"),
                            ("passport number ", "X1234567"), ("password is ", "hunter22"), ("account_id=", "12345678"),
                            ("SSN nr: ", "078-05-1120"), ("account number is '", "12345678"), ("token ", "id-123456")):
        assert personal_data.find_spans(cue + identifier) == [("account", len(cue), len(cue + identifier))], cue
    for text in ("account number: none", "the account is closed", "token no. 5", "account notes 12345678",
                 "account 2021-03-05", "secret agent007", "Scores: 12 15 18 22 31 45 50", "ISBN 978-3-16-148410-0",
                 "at 20210305 120000 123", "GB82 WEST 1234 5698 7654 33"):
        assert personal_data.find_spans(text) == [], text


def test_bank_account_numbers_are_validated():
    # Published examples of the format.
    for number in ("GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "NO93 8601 1117 947"):
        assert personal_data.find_spans(f"to {number} NOW") == [("account", 3, 3 + len(number))]
        assert personal_data.find_spans(number) == [("account", 0, len(number))]


def test_license_templates(spark):
    rows = texts(7) + ["Released under the MIT License.", "licensed under CC-BY NC 4.0", "Copyright 2020 Jo. All rights reserved",
                       "licensed under the GNU General Public License, version 3"]
    got = license_scan.license_notices(frame(spark, rows), license_scan.NAMES | license_scan.NOTICES).collect()
    for row in got:
        found = words(rows[row["doc_id"]])
        plain = sorted((k, label) for label, name in license_scan.NAMES.items() for k in range(len(found))
                       if found[k: k + len(words(name))] == words(name))
        assert row["n_words"] == len(found)
        assert sorted((m["start"], m["label"]) for m in row["matches"] if m["label"] in license_scan.NAMES) == plain
    labels = {r["doc_id"]: {m["label"] for m in r["matches"]} for r in got}
    assert [labels[len(rows) - 4 + i] - set(license_scan.NAMES) for i in range(4)] == \
        [{"mit-notice"}, {"cc-by-nc-4.0"}, {"all-rights-reserved"}, {"gpl-notice"}]


def test_reserved_rights_need_no_copyright_line(spark):
    rows = ["Some prose.\nAll rights reserved.", "Copyright 2020 Jo. All rights reserved", "All rights", None]
    got = license_scan.license_notices(frame(spark, rows), license_scan.NOTICES).collect()
    assert {r["doc_id"]: {m["label"] for m in r["matches"]} for r in got} == \
        {0: {"all-rights-reserved"}, 1: {"all-rights-reserved"}, 2: set(), 3: set()}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the “Software”), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED “AS IS”, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
   disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of Jo nor the names of its contributors may be used to endorse or promote products derived from this
   software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY JO ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL JO BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
GPL = """# This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
# License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""


def test_whole_licence_wording_is_needed(spark):
    # The second text adds a condition, the fourth lacks one.
    rows = [MIT, MIT.replace("THE SOFTWARE IS PROVIDED", "The Software shall be used for Good, not Evil.\nTHE SOFTWARE IS PROVIDED"),
            BSD, BSD[:BSD.index("3. ")] + BSD[BSD.index("THIS SOFTWARE IS"):], GPL, MIT[:300]]
    got = license_scan.license_notices(frame(spark, rows), license_scan.NOTICES).collect()
    labels = {r["doc_id"]: [m["label"] for m in r["matches"]] for r in got}
    assert [labels[i] for i in range(6)] == [["mit-grant"], [], ["bsd-3-clause"], ["bsd-2-clause"], ["gpl-header"], []]


def test_optional_and_replaceable_wording():
    automaton = license_scan.compile_template("t", "a <<beginOptional>>b c<<endOptional>> <<var;words=2>> d")

    def matched(text: str) -> int:
        data = np.frombuffer(text.encode(), np.uint8)
        found = license_scan.Words(data, np.array([0, len(data)]))
        return automaton.match(found, 0, len(found.starts))

    assert [matched(t) for t in ("a b c x d", "a x y d", "a d", "a b x y d", "a b c d", "a x d d")] == [5, 4, 0, 0, 4, 4]


def test_empty_tables(spark, ranks):
    docs = frame(spark, ["x"]).where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (bpe.encode_documents(docs, ranks), simhash.near_duplicates(docs), personal_data.personal_data(docs),
                   decontaminate.benchmark_overlap(docs, items), license_scan.license_notices(docs, license_scan.NAMES)):
        assert result.count() == 0
