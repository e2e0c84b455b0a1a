"""Operators over documents against plain Python, on small rows with nulls, blanks and repeats."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelspark.llm import mixing, near_copies, packing, passages, privacy, quality
from reelspark.llm.suffixes import suffix_array
from reelspark.llm.tokens import token_ids

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, n_words string, spans int, size int, id int"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 7))) for _ in range(n))


ODD = [None, "", "  \t\n ", "one", "x" * 300, "ab" * 400, "é" * 130, prose(1, 4), prose(2, 80), prose(2, 80),
       prose(3, 200), prose(3, 200) + " end", prose(4, 3000), "Same line here\n" * 30, "A  b\x0bc\r\nA b c\n" * 3]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns named like those the operators add must not disturb them."""
    rows = [(i, t, [None, "a", "b", ""][i % 4], "mine", 7, 1, 2) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, DOCS).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_statistics_equal_plain_counts(docs):
    got = {r["doc_id"]: r for r in quality.text_statistics(docs).collect()}
    for i, text in enumerate(ODD):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in (k, k + 1, k + 2)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"], got[i]["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines))), i


def test_learned_rules_judge_unseen_documents(spark, docs, no_docs):
    def rows(start, n):  # made up: bad texts carry a symbol after every second word
        return [(i, prose(i, 90) if i % 3 else re.sub(r"(\w+ \w+)", r"\1$$", prose(i, 90)), int(i % 3 > 0))
                for i in range(start, start + n)]
    known = spark.createDataFrame(rows(0, 240), "doc_id long, text string, quality int")
    fresh = spark.createDataFrame(rows(1000, 90), "doc_id long, text string, quality int")
    everything = known.unionByName(fresh).drop("quality")
    judged = quality.judge_documents(everything, known.select("doc_id", "quality")).join(fresh.drop("text"), "doc_id")
    assert judged.where(F.col("kept") == (F.col("quality") == 1)).count() == 90
    nothing = known.select("doc_id", "quality").limit(0)
    assert quality.judge_documents(docs, nothing).where("kept").count() > 0
    assert quality.accepted_documents(docs, nothing).columns == docs.columns
    assert quality.judge_documents(no_docs, nothing).count() == 0


def test_mix_meets_targets_and_reruns_agree(spark, docs, no_docs):
    rows = [(i, prose(i, 5 + i % 40), None if i % 10 == 9 else "big" if i % 2 else f"s{i % 6}") for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized = mixing.sized_documents(table)
    mixed = mixing.with_copies(sized, mixing.mixing_plan(sized)).collect()
    again = mixing.with_copies(sized.repartition(7), mixing.mixing_plan(sized.repartition(5))).collect()
    assert {r["doc_id"]: r["copies"] for r in mixed} == {r["doc_id"]: r["copies"] for r in again}
    taken, total, target = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
        total[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(total.values()))
    for source, words in taken.items():
        assert target[source] <= 3 * total[source] + 1e-6
        assert abs(words - target[source]) <= 45, source
    weights = {s: k % 3 + 1 for k, s in enumerate(sorted(total, key=lambda s: (s is None, s or "")))}
    level = max(target[s] / weights[s] for s in total)  # of the sources that are not at their limit
    assert all(target[s] == pytest.approx(min(3 * total[s], level * weights[s])) for s in total)
    kept = Counter(r["doc_id"] for r in mixing.mix_documents(table).collect())
    assert kept == {r["doc_id"]: r["copies"] for r in mixed if r["copies"]}
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_documents(no_docs).count() == 0


def test_longer_documents_are_likelier_to_be_sampled(spark):
    # 300 documents each of 4 and of 100 words: a chance of 0.06 and one of 0.3
    rows = [(i, "a " * (100 if i % 2 else 4), "x" if i < 600 else "y") for i in range(1200)]
    weights = spark.createDataFrame([("x", 3), ("y", 17)], "source string, weight int")
    mixed = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights)
    taken = Counter(r["doc_id"] % 2 for r in mixed.where("source = 'x'").collect())
    assert 70 < taken[1] < 110 and 5 < taken[0] < 35


def test_repeats_that_every_chunk_holds_go_to_all_buckets():
    texts = pd.DataFrame({"id": range(120), "text": [(prose(7, 40) + prose(1000 + i // 2, 10)).encode() for i in range(120)]})
    homes = Counter()
    for at in range(0, 120, 3):
        for part in passages._cut(200)(iter([texts[at: at + 3]])):
            homes.update(part["bucket"][part["key"].isna()])
    assert sum(homes.values()) == 40 and max(homes.values()) == 1


def near_groups(rows):
    sets = {}
    for i, text in rows:
        words = [w.lower() for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_copies_equal_all_pairs(spark, docs, no_docs):
    rows = list(enumerate(ODD))
    for group in range(4):  # families whose members differ in a few words, so that links form chains
        words = prose(100 + group, 120).split()
        for k in range(60):
            words[random.Random(k + group).randrange(120)] = f"w{k}"
            rows.append((len(rows), " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copies(table).collect()}
    assert got == near_groups(rows)
    assert near_copies.without_near_copies(docs).columns == docs.columns
    assert near_copies.near_copies(no_docs).count() == 0


def test_rows_without_an_id_stand_alone_and_leave_large_ids_exact(spark):
    big, text = 2**60 + 1, prose(9, 60)
    rows = [(big, text), (None, text), (big + 2, text + " x"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    copies = {(r["doc_id"], r["component_id"], r["kept"]) for r in near_copies.near_copies(table).collect()}
    assert copies == {(big, big, True), (big + 2, big, False), (None, None, True)}
    left = Counter((r["doc_id"], r["n_removed"], r["kept"]) for r in passages.without_repeats(table).collect())
    assert left == Counter([(big, 0, text.encode()), (None, 0, text.encode()), (big + 2, len(text), b" x"), (None, 0, b"")])
    packed = packing.pack_documents(table, 1024, os.environ["TOKENIZER_DIR"])
    assert Counter(r["doc_id"] for r in packed.collect()) == Counter([big, None, big + 2, None])


def test_cells_of_two_blocks_link_across_them():
    sets = [np.arange(10, dtype=np.uint64) + shift for shift in (0, 1, 50, 51)]
    assert near_copies.cell_links([1, 2, 3, 4], sets, [True, False, True, False], False) == [(1, 2), (3, 4)]
    assert near_copies.cell_links([1, 2, 3, 4], sets, [True, True, False, False], False) == []


def test_repeated_passages_equal_a_scan_of_all_windows(spark, docs, no_docs):
    rows = [*enumerate(ODD), *[(100 + k, prose(k, 20) + prose(77, 60)[k:] + prose(k + 1, 9)) for k in range(12)]]
    seen, want = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        runs = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(gone)))
        want[i] = (len(data), sum(gone), runs, bytes(c for c, g in zip(data, gone) if not g))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r[0]: (*r[1:4], bytes(r[4])) for r in passages.without_repeats(table).collect()}
    assert got == want
    assert passages.without_repeats(no_docs).count() == 0
    assert passages.without_repeats(docs).count() == len(ODD)


def test_suffixes_are_sorted():
    for letters, n in ((1, 50), (2, 300), (4, 900), (256, 400)):
        data = np.random.default_rng(n).integers(0, letters, n).astype(np.uint8)
        order = suffix_array(data, n + 8).tolist()
        assert order == sorted(range(n), key=lambda i, b=data.tobytes(): b[i:])


def test_long_repeats_are_not_sorted_again_for_each_word(monkeypatch):
    data, sorted_rows, plain = np.random.default_rng(1).integers(97, 123, 20_000).astype(np.uint8), [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: (sorted_rows.append(len(keys[0])), plain(keys))[1])
    order = suffix_array(np.concatenate([data, data]), 100)
    assert sum(sorted_rows) < len(data)
    place = np.argsort(order)
    assert (np.abs(place[:len(data) - 100] - place[len(data): -100]) == 1).all()


def test_stretches_hold_every_window_once_and_equal_windows_share_a_key(monkeypatch):
    texts = [(t or "").encode() for t in ODD]
    monkeypatch.setattr(passages, "BLOCK", 50)  # so that stretches cross from one block to the next
    ids, offsets = np.arange(len(texts)), np.full(len(texts), 7)
    found, keys = [], defaultdict(set)
    for key, doc, start, windows, *_ in zip(*passages.stretches(ids, offsets, texts)):
        for at in range(start - 7, start - 7 + windows):
            found.append((doc, at))
            keys[texts[doc][at: at + 100]].add(key)
    assert found == [(doc, at) for doc, text in enumerate(texts) for at in range(len(text) - 99)]
    assert all(len(k) == 1 for k in keys.values())


def test_personal_data(spark, docs, no_docs):
    # made up: addresses and numbers for the test
    texts = ["a@b.c_d@e.fg x@y", "1.2.3.4.5.6.7.8 256.1.1.1 01.2.3.4", "call +1 (202) 555-0143, +12", "9" * 20000,
             "card 4111 1111 1111 1111 4111111111111112", "a" * 20000 + " @", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [(s["start"], s["end"], privacy.KINDS[s["kind"]]) for s in r["spans"]]
             for r in privacy.personal_data(table).collect()}
    assert found[0] == [(0, 5, "email"), (5, 12, "email")]
    assert found[1] == [(0, 7, "ip"), (8, 15, "ip"), (26, 34, "ip")]
    assert found[2] == [(5, 22, "phone")] and found[3] == found[5] == found[6] == found[7] == []
    assert found[4] == []  # both numbers are one match, which is too long
    clean = privacy.without_personal_data(docs)
    assert clean.columns == docs.columns and clean.count() == len(ODD)
    assert privacy.personal_data(no_docs).count() == 0


def test_terms_that_reveal_an_entity_are_marked(spark):
    # made up: Zorblat only ever stands with one address, in different surroundings
    rows = [(i, f"the and of\nZorblat of the {'abcd'[i]} z@q.example of a" + "\nthe of and a in" * 20) for i in range(4)]
    copies = [(10 + i, "Quxley of the same y@q.example of a") for i in range(6)]
    table = spark.createDataFrame(rows + copies, "doc_id long, text string")
    texts = {r["doc_id"]: r["text"] for r in privacy.without_personal_data(table).collect()}
    assert texts[0].startswith("the and of\n[TERM] of the a [EMAIL] of a\nthe of")
    assert texts[10] == "Quxley of the same [EMAIL] of a"


def test_names_in_signatures_are_marked_but_not_those_in_near_copies(spark):
    # made up: names, user names and addresses for the test
    letters = [(i, f"{prose(50 + i, 60)}\nBest regards,\nZorblat zorb77 z1@q.example") for i in range(5)]
    words = prose(70, 300).split(" ")
    copies = [(10 + i, " ".join(words[:40 * i] + ["changed"] + words[40 * i + 1:]) + "\nQuxley y@q.example") for i in range(5)]
    notes = [(20 + i, f"{prose(90 + i, 3)} Plimsy p@q.example") for i in range(4)]
    table = spark.createDataFrame(letters + copies + notes, "doc_id long, text string")
    last = {r["doc_id"]: r["text"].split("\n")[-1] for r in privacy.without_personal_data(table).collect()}
    assert {last[i] for i in range(5)} == {"[TERM] [TERM] [EMAIL]"}
    assert {last[10 + i] for i in range(5)} == {"Quxley [EMAIL]"}
    assert all(last[20 + i].endswith(" [TERM] [EMAIL]") for i in range(4))


def test_hiding_personal_data_leaves_other_columns_alone(spark):
    schema = "spans string, doc_id long, text string, id int, row string, _terms string"
    # made up: an address that many documents hold
    table = spark.createDataFrame([("kept", 1, "to a@b.example", 7, "r", "t"), (None, 2, None, None, None, None)], schema)
    assert [tuple(r) for r in sorted(privacy.without_personal_data(table).collect(), key=lambda r: r["doc_id"])] == [
        ("kept", 1, "to [EMAIL]", 7, "r", "t"), (None, 2, None, None, None, None)]


def test_endless_addresses_and_runs_of_white_space(spark):
    # made up: an address of 200,000 parts, and texts of spaces and line breaks only
    parts = [("a@b", ".c", 200_000), ("x", " ", 1_000_000), ("", "\n", 1_000_000)]
    table = (spark.createDataFrame([(i, *p) for i, p in enumerate(parts)], "doc_id long, start string, part string, n int")
             .select("doc_id", F.expr("concat(start, repeat(part, n))").alias("text")))
    spans = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"]] for r in privacy.personal_data(table).collect()}
    assert spans[0] == [(0, 400_003)] and not spans[1] and not spans[2]
    packed = packing.pack_documents(table.where("doc_id in (1, 2)"), 1024, os.environ["TOKENIZER_DIR"])
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {1, 2}


def test_packing_places_every_piece(spark, docs, no_docs):
    folder = os.environ["TOKENIZER_DIR"]
    table = docs.unionByName(docs)  # repeated rows are packed as often as they come
    rows = packing.pack_documents(table, 128, folder).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == [sum(q[1] for q in places[:k]) for k in range(len(places))]
        assert sum(p[1] for p in places) <= 128
    ids = {i: np.array([*token_ids(folder, t), 2], dtype="<u4") for i, t in enumerate(ODD)}
    assert sum(r["length"] for r in rows) == 2 * sum(map(len, ids.values()))
    for r in rows:
        piece = ids[r["doc_id"]][r["start"]: r["start"] + r["length"]]
        assert zlib.crc32(piece.tobytes()) == r["ids_crc32"] and (r["piece"] == 0 or r["length"] == 128)
    assert packing.pack_documents(no_docs, 128, folder).count() == 0


def test_packing_reaches_the_bound_on_easy_counts():
    for counts in ({60: 50, 40: 50}, {51: 7}, {70: 10, 20: 10, 10: 10}, {100: 3, 1: 100}):
        full = np.zeros(101, dtype=np.int64)
        full[list(counts)] = list(counts.values())
        plan = packing.plan_sequences(counts, 100)
        placed = Counter()
        for filling, times in plan:
            assert sum(filling) <= 100
            placed.update({s: times * filling.count(s) for s in set(filling)})
        assert placed == Counter(counts) and sum(t for _, t in plan) == packing.least_sequences(full, 100)


def test_token_ids_equal_the_tokenizer_file():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in [t for t in ODD if t] + ["It's 35c…   　x", "日本語 😀 á", "<|endoftext|> x", "a\n\n  b  "]:
        assert token_ids(folder, text) == tokenizer.encode(text, add_special_tokens=False).ids
    assert hashlib.sha256(b"").hexdigest() and token_ids(folder, None) == []
