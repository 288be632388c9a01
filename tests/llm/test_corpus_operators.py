"""Corpus operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from vitrine.llm import (bpe, components, fingerprints, jobs, language, near_text, packing, passages, personal, quality,
                         repeated_lines, urls, vectors)


def vocabulary(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return jobs.tokenizer_file(name)


def groups(links, nodes):
    """Smallest connected node of each node, by repeated relabelling."""
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_cycles_and_repeated_links(spark):
    links = [(k + 1, k) for k in range(1, 40)] + [(50, 60), (60, 70), (70, 50), (50, 60), (5, 5)]
    found = components.components(spark.createDataFrame([*links, (None, 3)], "x bigint, y bigint"))
    assert {r.node: r.component for r in found.collect()} == groups(links, {n for link in links for n in link})
    assert components.components(spark.createDataFrame([], "x string, y string")).count() == 0


def test_ids_and_decoded_text_equal_the_tokenizer_library(make_docs, sentence):
    from tokenizers import Tokenizer
    definition = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_str(definition.decode())
    texts = ["", None, "  \n\t", "Don't STOP, naïve café!!", "ΑΣ ΣΑΣ İı ǅ ﬁ", "a<|endoftext|>B <|startoftext|>", "日本語 🎉🎉 ½ Ⅷ ١٢",
             "\x00\x1c a\x85b !֋{", "x" * 3000, sentence(1, 4000), sentence(1, 4000)]
    rows = bpe.encode_documents(make_docs(list(enumerate(texts))), definition).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(row.decoded.encode()).hexdigest()


def test_packing_keeps_every_id_once_with_little_padding(make_docs, sentence):
    from tokenizers import Tokenizer
    definition = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition.decode())
    texts = [None, "", "<|endoftext|> é", sentence(3, 3000), *(sentence(k, 20 + 7 * (k % 40)) for k in range(300))]
    pieces = packing.pack(make_docs(list(enumerate(texts))), definition).toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*library.encode(texts[doc] or "", add_special_tokens=False).ids, 0], "<u4")
        assert b"".join(map(bytes, own.ids)) == ids.tobytes() and set(own.doc_tokens) == {len(ids)}
        assert [zlib.crc32(bytes(x)) for x in own.ids] == own.ids_crc32.tolist()
    pieces = pieces.sort_values(["sequence_id", "offset"])
    assert (pieces.groupby("sequence_id").length.cumsum() - pieces.length == pieces.offset).all()
    filled = pieces.groupby("sequence_id").length.sum()
    assert filled.max() <= 1024 and filled.sum() / (1024 * len(filled)) > 0.97
    assert packing.pack(make_docs([]), definition).count() == 0


def test_long_white_space_has_the_ids_of_the_tokenizer_library(make_docs):
    from tokenizers import Tokenizer
    definition = vocabulary("byte_bpe_50k.json")
    library, encoding = Tokenizer.from_str(definition.decode()), packing.byte_level_encoding(definition)
    for space in (" " * 20_000, "\n" * 12_345, " \t\n" * 5_000, "\u3000 " * 6_000):
        for text in (space, f"a{space}b", f"a.{space}<|endoftext|>{space}\n", f"{space}12 {space}'s", "x" + " " * 9_999 + "y"):
            assert packing.encode(encoding, text) == library.encode(text, add_special_tokens=False).ids
    pieces = packing.pack(make_docs([(1, "a" + " " * 5_000_000 + "b"), (1, "a"), (1, "a")]), definition, with_ids=False).collect()
    assert len({row.sequence_id for row in pieces}) < len(pieces) and sum(row.length == 2 for row in pieces) >= 2


@pytest.mark.parametrize("capacity", [1024, 1020, 37])
def test_short_texts_fill_sequences_of_any_capacity(make_docs, sentence, capacity):
    docs = make_docs([(k, sentence(k, 1 + k % 3)) for k in range(3_000)])
    pieces = packing.pack(docs, vocabulary("byte_bpe_50k.json"), capacity).toPandas()
    filled = pieces.groupby("sequence_id").length.sum()
    assert filled.max() <= capacity and filled.sum() / (capacity * len(filled)) > 0.96


def test_column_generation_meets_the_demand_exactly():
    sizes, demand = np.array([3, 5, 7, 11, 30]), np.array([40, 31, 0, 17, 9])
    found = packing.patterns(sizes[demand > 0], demand[demand > 0], 32)
    assert sum(p * n for p, n in found).tolist() == demand[demand > 0].tolist()
    assert all(p @ sizes[demand > 0] <= 32 for p, _ in found)


def test_later_copies_of_repeated_passages_go(make_docs, sentence):
    long, short, run = sentence(1, 60), sentence(2, 9), [sentence(k, 20) for k in (3, 4, 5)]
    texts = {1: f"{long}\n{short}", 2: f"{sentence(9, 30)}\n {long} \n{short}", 3: "\n".join(run), 4: "\n".join(["own words", *run, "", "end"]),
             5: "\n".join(run[:2]), 6: None, 7: "", 8: f"{long}\n{long}"}
    docs = make_docs([*texts.items(), (2, texts[2]), (None, long)])
    rows = repeated_lines.remove_repeated(docs).collect()
    assert len(rows) == len(texts) + 2 and set(docs.columns) <= set(rows[0].asDict())
    assert {r.doc_id: r.text for r in rows if r.doc_id} == texts | {2: f"{sentence(9, 30)}\n{short}", 4: "own words\n\nend", 8: ""}
    assert [r.text for r in rows if r.doc_id is None] == [long]
    assert repeated_lines.remove_repeated(make_docs([])).count() == 0


def test_repeated_passages_within_lines_go(make_docs, sentence):
    passage, own = sentence(1, 60), [sentence(k, 20) for k in range(2, 8)]
    texts = {1: f"{own[0]} {passage} {own[1]}", 2: f"{own[2]} {passage} {own[3]}", 3: f"{own[4]} {passage.replace(' ', chr(10), 30)}\n{own[5]}",
             4: " ".join(passage.split()[:49]), 5: passage.upper(), 6: "word " * 120}
    rows = repeated_lines.remove_repeated(make_docs([*texts.items()])).collect()
    assert {r.doc_id: r.text for r in rows} == texts | {2: f"{own[2]} {own[3]}", 3: f"{own[4]}\n{own[5]}", 6: ("word " * 50).strip()}


def test_repeated_passages_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    source = rng.integers(0, 40, 400).astype(str)
    docs = []
    for i in range(60):
        a, b = rng.integers(0, 380, 2)
        docs.append((i, 0, " ".join([*rng.integers(0, 40, 9).astype(str), *source[a:a + 12], *source[b:b + 7], *["7"] * int(rng.integers(0, 20))])))
    first, expected = {}, set()
    for i, _, text in docs:
        words = [(m.start(), m.end(), m[0]) for m in re.finditer(r"\S+", text)]
        for k in range(len(words) - 7):
            at = first.setdefault(tuple(w[2] for w in words[k:k + 8]), (i, k))
            if at[0] != i or k >= at[1] + 8:
                expected.update((i, at) for at in range(words[k][0], words[k + 7][1]))
    found = passages.repeated(spark.createDataFrame(docs, "doc_id bigint, version bigint, text string"), 8).collect()
    assert len(expected) > 50 and {(r.doc_id, at) for r in found for s in r.spans for at in range(s.start, s.end)} == expected


def test_passages_are_compared_one_by_one_only_where_most_of_their_words_repeat(make_docs, sentence, monkeypatch):
    sizes, store = [], passages.store

    def counted(table):
        stored = store(table)
        sizes.append(stored.count())
        return stored

    monkeypatch.setattr(passages, "store", counted)
    shared = sentence(1, 30)
    docs = make_docs([(k, f"{sentence(2 * k + 2, 60)} {shared} {sentence(2 * k + 3, 60)}") for k in range(20)]).select("doc_id", F.lit(0).cast("bigint").alias("version"), "text")
    assert passages.repeated(docs, 50).count() == 0
    assert max(sizes) == sizes[0]  # no table has more rows than there are blocks


def test_repeated_lines_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    pool = ["a", "b c", " d e f ", "g  h", "i j k l m", "", "  ", "\t"]
    docs = [(i, 0, "\n".join(rng.choice(pool, int(rng.integers(0, 14))))) for i in range(50)]
    first, expected = {}, set()
    for i, _, text in docs:
        lines = [line.strip(" ") for line in text.split("\n") if line.strip(" ")]
        for k in range(len(lines)):
            n = next((n for n in range(1, len(lines) - k + 1) if sum(x.count(" ") + 1 for x in lines[k:k + n]) >= 9), None)
            if n and first.setdefault(tuple(lines[k:k + n]), (i, k)) != (i, k):
                expected.update((i, place) for place in range(k, k + n))
    found = repeated_lines.repeated(spark.createDataFrame([*docs, docs[7]], "doc_id bigint, version bigint, text string"), 9).collect()
    assert len(expected) > 20 and {(r.doc_id, place) for r in found for place in r.gone} == expected


def test_near_duplicate_documents_equal_brute_force(make_docs, sentence):
    base = sentence(1, 100).split()
    edit = lambda *places: " ".join("edited" if k in places else w for k, w in enumerate(base))
    texts = {5: " ".join(base), 2: edit(50), 3: edit(50, 10), 9: edit(10, 50, 70), 11: edit(5, 25, 45, 65, 85), 12: " ".join(base).upper(),
             20: "one two", 21: "ONE\ttwo", 22: "two one", 30: None, 31: " \n", 40: sentence(8, 300)}
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(len(words) - 3, min(len(words), 1)))}
    links = [(a, b) for a, b in combinations(texts, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    rows = near_text.near_duplicates(make_docs([*texts.items(), (5, texts[5]), (None, texts[5])]), words=4).collect()
    assert len(rows) == len(texts) + 2
    assert {r.doc_id: r.component_id for r in rows if r.doc_id} == groups(links, texts)
    assert {r.doc_id: r.n_shingles for r in rows if r.doc_id} == {i: len(s) for i, s in sets.items()}
    assert [(r.component_id, r.kept) for r in rows if r.doc_id is None] == [(None, True)]
    assert near_text.near_duplicates(make_docs([])).count() == 0


def test_base_personal_data_equals_plain_patterns(make_docs):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in value.split(".")),
                "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    texts = {1: "é a.b@c.d_e@f.gh x@y z@w. q@@r.s a@b@c.de", 2: "1.2.3.4.5.6.7.8 256.1.1.1 00012.3.4.5", 3: "4111 1111-1111 1111, 4111111111111112",
             4: "call +1 (988) 555-2485 or +12", 5: None, 6: "", 7: "1" * 30000 + " " + "a" * 30000, 8: "+4111111111111111 1.1.1.1@x.yz",
             9: 'key token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" and file2024name01x'}
    rows = {r.doc_id: r for r in personal.find(make_docs([*texts.items()])).withColumn("w", personal.written(F.col("found"))).collect()}
    for i, text in texts.items():
        spans = sorted((m.start(), k, kind, m.end()) for k, kind in enumerate(plain) for m in re.finditer(plain[kind], text or "") if valid(kind, m[0]))
        assert [(s.start, s.order, s.kind, s.end) for s in rows[i].found if s.kind != "secret"] == spans
    assert [s.value[:6] for s in rows[9].found] == ["24be64"]
    redacted = {r.doc_id: r.text for r in personal.redact(make_docs([*texts.items()])).collect()}
    assert redacted[4] == "call [PHONE] or +12" and redacted[5] is None and redacted[7] == texts[7]
    assert personal.find(make_docs([])).count() == 0


def test_languages_of_held_out_documents(spark, make_docs):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    automata = language.learn(docs.where(~jobs.held_out()))
    found = language.identify(docs.where(jobs.held_out()), automata, F.col("lang"), F.length("text").alias("n"))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = language.identify(make_docs([(1, None), (2, "123 !!"), (3, ""), (4, "the of and")]), automata).collect()
    assert [(r.lang_pred, r.score) for r in odd[:3]] == [("und", 0.0)] * 3 and odd[3].lang_pred == "en"
    assert language.identify(make_docs([(1, "abc")]), []).first().lang_pred == "und"


def test_languages_are_learned_from_long_and_much_repeated_texts(make_docs, sentence):
    texts = [sentence(1, 3000), *[sentence(2, 500)] * 3000, sentence(3, 500)]
    docs = make_docs([*enumerate(texts)]).withColumn("lang", F.when(F.col("doc_id") == 0, "long").otherwise("copied"))
    sizes = {a.language: a.size for a in language.learn(docs)}
    assert sizes["copied"] == len(texts[1]) + len(texts[-1]) + 2 and len(texts[0]) < sizes["long"] < len(texts[0]) + 20
    unlabelled = make_docs([(1, "some words"), (2, "12 !"), (3, None)])
    assert [r.doc_id for r in corpus_pipeline.keep_languages(None, unlabelled, "").collect()] == [1]


def test_phrases_equal_greedy_longest_matches():
    import pyarrow as pa
    source = "abracadabra alakazam"
    parser = language.Parser([language.Automaton.of("x", source.encode())])
    for text in ("abra", "zabra cad", "qqq", "kazam kazam abracada"):
        count, rest = 0, text
        while rest:
            n = next((n for n in range(len(rest), 0, -1) if rest[:n] in source), 1)
            count, rest = count + 1, rest[n:]
        assert parser.phrases(pa.array([text]))[0, 0] in (count, count + 1)  # an unknown first byte opens one more


def test_fingerprints_follow_the_next_document(make_docs, sentence):
    texts = {1: sentence(1, 80), 4: sentence(2, 60), 6: "", 7: None, 9: sentence(3, 50), 100: sentence(1, 80), 200: sentence(1, 80)}
    rows = {r.doc_id: r for r in fingerprints.document_fingerprints(make_docs([*texts.items()])).collect()}
    ids = sorted(texts)
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, half = texts[i] or "", len(texts[i] or "") // 2
        edited = text[:len(text) - half] + (texts[following] or "")[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(text)
    assert rows[1].fingerprint == rows[100].fingerprint and rows[100].near_next == 1.0 and rows[100].n_near == 2
    assert rows[1].near_edited > rows[1].near_next and rows[1].n_near is None
    assert fingerprints.document_fingerprints(make_docs([])).count() == 0


def test_close_fingerprints_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = [int(x) for x in rng.integers(-2**63, 2**63, 4)]
    prints = [base, base]
    for n in [*range(1, 41), *[31] * 20, *[32] * 20]:
        changed = list(base)
        for bit in rng.choice(256, n, replace=False).tolist():
            changed[bit // 64] ^= -2**63 if bit % 64 == 63 else 1 << bit % 64
        prints.append(changed)
    frame = spark.createDataFrame([(p,) for p in prints], "numbers array<bigint>")
    bits = lambda a, b: sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(a, b))
    found = {tuple(r.numbers): r.n_near for r in fingerprints.within_radius(frame.limit(6), frame).collect()}
    assert found == {tuple(q): sum(bits(p, q) <= 31 for p in prints) for q in prints[:6]} and found[tuple(base)] == 53


def test_rules_learn_quality(spark, make_docs):
    folder = data_dir("sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score(docs, labels.where(~jobs.held_out()))
    right = scored.join(labels, "doc_id").where(jobs.held_out()).agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    few = quality.score(make_docs([(1, None), (2, ""), (2, "a b")]), labels.where("false")).collect()
    assert [(r.score, r.predicted) for r in few] == [(0.5, 1)] * 3


def test_verdicts_reach_aliases(spark):
    link = '<link href="{}" rel="canonical">'.format
    pages = [(1, "http://a.net/x", ""), (2, "https://b.com/1", link("http://a.net/x#top")), (3, "http://c.com/2", link("https://b.com/1")),
             (4, "http://WWW.Example.NET/en/7?q", None), (5, None, "x"), (6, "no address", ""), (7, "http://a.net", ""),
             (8, "http://d.com/", '<meta http-equiv="refresh" content="0; url=http://example.net/en/1">'), (9, "http://notnet/x", ""),
             (10, "http://e.com/a", link("/b")), (10, "http://e.com/a", link("/b"))]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    found = [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in urls.judge(frame, jobs.URL_RULES).sort("page_id").collect()]
    assert found == [(1, "a.net", "/x", "net/", "block"), (2, "b.com", "/1", None, "block"), (3, "c.com", "/2", None, "block"),
                     (4, "www.example.net", "/en/7", "example.net/en/", "allow"), (5, "", "", None, "allow"), (6, "", "", None, "allow"),
                     (7, "a.net", "", None, "allow"), (8, "d.com", "/", None, "allow"), (9, "notnet", "/x", None, "allow"),
                     (10, "e.com", "/a", None, "allow"), (10, "e.com", "/a", None, "allow")]


def test_near_duplicate_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 64))
    points = (centres[rng.integers(0, 6, 240)] + 0.11 * rng.normal(size=(240, 64))).astype(np.float32)
    labels = rng.integers(0, 2, 240)
    rows = [(k, v.tolist(), int(label)) for k, (v, label) in enumerate(zip(points, labels))]
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    links = [(a, b) for a, b in combinations(range(240), 2) if labels[a] == labels[b] and unit[a] @ unit[b] >= 0.98]
    odd = [(300, None, 1), (301, [0.0] * 64, 1), (302, [float("nan")] * 64, 1), (303, [None] * 64, 1), (304, rows[0][1], None), (305, [], 1),
           (306, rows[0][1][:10], rows[0][2])]
    frame = spark.createDataFrame([*rows, *odd, rows[0]], "vec_id bigint, embedding array<float>, label int")
    found = {r.vec_id: r for r in vectors.near_duplicates(frame).collect()}
    expected = groups(links, [*range(240), *range(300, 307)])
    assert len(links) > 100 and {i: r.component_id for i, r in found.items()} == expected
    assert all(found[i].n_links == sum(i in link for link in links) for i in found)
    assert vectors.near_duplicates(frame.where("false")).count() == 0


def test_pipeline_filters_cleans_and_packs(spark, make_docs, sentence, tmp_path):
    vocabulary("byte_bpe_50k.json")
    copy = sentence(1, 200)
    docs = make_docs([(1, copy), (2, copy.replace(" ", "  ", 1)), (3, "123 456"), (4, None), (5, sentence(2, 40) + " write to ann@example.org"), (6, copy)])
    docs = docs.withColumn("lang", F.lit("en"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == {1, 5}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0, name
