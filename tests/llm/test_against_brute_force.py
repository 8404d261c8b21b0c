"""Results on small texts equal plain Python that looks at everything."""

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from petalcast.llm import components, decontaminate, disclosure, host_rules, near_duplicates, token_store
from tests.llm.texts import words


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'a' AS source")


def test_rule_counts(spark):
    rng = random.Random(1)
    texts = [words(rng, rng.randrange(60), "ab") for _ in range(60)] + ["a\n\n|b\n|b\n \n", "x " * 30, None, "é $\x0b1"]
    for row in host_rules.document_facts(documents(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = collections.defaultdict(list)
        for i in range(len(found) - 7):
            places[tuple(found[i:i + 8])].append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_hosts_that_mostly_fail_are_rejected(spark):
    good, bad = "some plain words that never say a thing twice " + " ".join(map(str, range(20))), "a b c"
    rows = [(i, good, "good") for i in range(50)] + [(100 + i, bad, "bad") for i in range(50)] + [(200, good, "bad"), (201, good, None)]
    judged = {r.doc_id: r for r in host_rules.apply_host_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert judged[0].kept and judged[201].kept and not judged[200].kept and not judged[200].base_failed and not judged[100].kept


def test_tokens_survive_the_store(spark, tmp_path, monkeypatch):
    import os
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(2)
    texts = [words(rng, rng.randrange(80), "abcé, .'ßΣ1!") for _ in range(50)] + ["", None, "<|endoftext|> it's we'LL", "e\u0301 İ ΑΣ", "가나 12"]
    token_store.write_tokens(documents(spark, texts), f"{tmp_path}/t", file, 1, block_tokens=500)
    tokenizer, start = Tokenizer.from_file(file), 0
    stored = token_store.read_tokens(spark, f"{tmp_path}/t").orderBy("start").collect()
    assert [r.doc_id for r in stored] == list(range(len(texts)))
    for row, text in zip(stored, texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert row.start == start and np.frombuffer(row.tokens, "<u4").tolist() == ids
        start += len(ids)
    tokens = {r.doc_id: r.tokens for r in stored}
    found = token_store.find_tokens(spark, f"{tmp_path}/t", [54, 0, 31, 31, 51, 99, -1]).collect()
    assert sorted((r.doc_id, r.tokens) for r in found) == [(k, tokens[k]) for k in (0, 31, 51, 54)]


def test_single_documents_among_repeated_and_missing_ids(spark, tmp_path):
    import os
    rows = [(None, "x"), (None, "y z"), (3, "b"), (3, "a"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    token_store.write_tokens(docs, f"{tmp_path}/t", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    stored = [(r.doc_id, r.tokens) for r in token_store.read_tokens(spark, f"{tmp_path}/t").collect() if r.doc_id in (3, 9)]
    assert sorted(tuple(r) for r in token_store.find_tokens(spark, f"{tmp_path}/t", [9, 3]).collect()) == sorted(stored)
    assert len(stored) == 3 and token_store.find_tokens(spark, f"{tmp_path}/t", []).count() == 0


@pytest.mark.parametrize("values", [[], [5], [0, 0, 0], [-7, -7, 3, 2 ** 40], list(range(1000)), [-2 ** 63, 2 ** 63 - 1], [1] * 700 + [10 ** 9]])
def test_packed_sequences_give_back_every_entry(values):
    data = token_store.elias_fano(np.array(values, dtype=np.int64))
    assert token_store.elias_fano_all(data).tolist() == values
    assert [token_store.elias_fano_select(data, i) for i in range(len(values))] == values


def passes_luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        v = int(c) * (1 + i % 2)
        total += v - 9 if v > 9 else v
    return total % 10 == 0


def plain_personal_data(text):
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            out.append((m.start(), 2, m.end()))
    out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return [(disclosure.KINDS[k], s, e) for s, k, e in sorted(out)]


def test_personal_data_is_found_as_by_plain_patterns():
    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choice("a1 .@+-9(4é") for _ in range(rng.randrange(45)))
        assert disclosure.personal_data(text) == plain_personal_data(text)


def test_terms_that_point_at_one_person_are_disclosed(spark):
    rng = random.Random(5)
    common = [words(rng, 1, "abcdefgh") + "xyz" for _ in range(30)]
    # invented addresses; "zaphod" always stands beside the first one
    texts = [" ".join(rng.choices(common, k=4) + ["zaphod", "p0@made.up"] + rng.choices(common, k=4)) for _ in range(8)]
    texts += [" ".join(rng.choices(common, k=5) + [f"p{i % 9 + 1}@made.up"] + rng.choices(common, k=5)) for i in range(90)]
    docs = documents(spark, texts)
    found = disclosure.find_disclosures(docs)
    terms = {texts[r.doc_id][s.start:s.end] for r in found.collect() for s in r.spans if s.kind == "term"}
    assert terms == {"zaphod"}
    clean = disclosure.sanitise(docs, found).where("doc_id = 0").first()
    assert "zaphod" not in clean.text and "[email]" in clean.text and clean.source == "a"


def test_terms_are_counted_and_marked_over_whole_texts(spark):
    rng = random.Random(8)
    common = [words(rng, 1, "abcdefgh") + "xyz" for _ in range(30)]

    def some(k):
        return rng.choices(common, k=k)

    # invented addresses; "zaphod" stands far from the first one, "usual" beside it and in many texts without any
    texts = [" ".join(["zaphod", *some(60), "usual", "p0@made.up", *some(4), "Zaphod"]) for _ in range(8)]
    texts += [" ".join([*some(9), "usual"]) for _ in range(80)] + [" ".join(some(9)) for _ in range(80)]
    # copies of one text are one text, so its words disclose nothing
    texts += [" ".join(["ford", *some(5), "p1@made.up"])] * 9
    found = disclosure.find_disclosures(documents(spark, texts)).collect()
    marked = collections.Counter(texts[r.doc_id][s.start:s.end] for r in found for s in r.spans if s.kind == "term")
    assert marked == {"zaphod": 8, "Zaphod": 8}


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)  # so that groups are cut into blocks
    rng = random.Random(6)
    texts = [words(rng, rng.randrange(3, 120)) for _ in range(40)]
    for base in texts[:6] + [texts[0]] * 5:
        for _ in range(6):
            edited = base.split()
            for _ in range(rng.randrange(3)):
                edited[rng.randrange(len(edited))] = "edit" + str(rng.randrange(9))
            texts.append(" ".join(edited))
    texts += [None, "", texts[0]]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in ((t or "").split() for t in texts)]
    links = {i: {j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)}

    def group(i):
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        return min(seen)

    found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts), recall=0.999999).collect()}
    assert {i: (r.class_id, r.n_links) for i, r in found.items()} == {i: (group(i), len(links[i])) for i in range(len(texts))}


def test_long_chains_are_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.root for r in components.components(chain).collect()} == {i: 0 for i in range(41)} | {100: 100, 101: 100}


@pytest.mark.parametrize("window", [3, 10])
def test_benchmark_words_in_documents(spark, window):
    rng = random.Random(7)
    texts = [words(rng, 200, "Ab") for _ in range(20)] + [None, "A b-a"]
    items = [(i, words(rng, rng.randrange(1, 14), "aB")) for i in range(12)] + [(50, None), (51, "--")]
    found = decontaminate.find_benchmark_text(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"),
                                              ["doc_id"], window=window, words_at_once=40).collect()
    for row in found:
        doc, hit, held = re.findall("[0-9a-z]+", (texts[row.doc_id] or "").lower()), set(), set()
        for item, text in items:
            parts = re.findall("[0-9a-z]+", (text or "").lower())
            for at in range(max(1, len(parts) - window + 1) if parts else 0):
                part = parts[at:at + window]
                for i in range(len(doc) - len(part) + 1):
                    if doc[i:i + len(part)] == part:
                        hit.update(range(i, i + len(part)))
                        held.add(str(item))
        assert (row.n_words, row.n_hit, row["items"]) == (len(doc), len(hit), sorted(held))
