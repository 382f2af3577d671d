"""Training-data operators against plain Python on small tables that the tests build.

All texts, chats and pages here are made up for the tests. Odd rows are part of every
table: nulls, empty texts, repeated rows and ids, and columns whose names clash.
"""

from __future__ import annotations

import base64
import collections
import hashlib
import io
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablekit.llm import (chat_format, line_dedup, near_duplicates, neighbours, packing, quality_ledger, source_mix,
                          token_files, url_templates, warc)
from tablekit.llm.shared import new_folder
from tablekit.llm.token_ids import ByteEncoder, WordEncoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_documents() -> list[tuple]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 7))) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 90))) + "\nShared  Line\n", f"s{i % 4}") for i in range(60)]
    base = rng.choices(words, k=120)
    for i in range(60, 90):  # near copies
        near = list(base)
        for _ in range(i % 9):
            near[rng.randrange(len(near))] = "x"
        rows.append((i, " ".join(near), "s1"))
    rows += [(90, rows[0][1], "s0"), (91, "", "s2"), (92, None, None), (None, "no id here", "s3"), (93, "\n \t\n", None),
             (94, "ÀB c " * 3000, "s2"), (5, rows[5][1], "s1"), (7, "another text under a used id", "s3")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*row, -1, "clash") for row in made_up_documents()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long, n_lines string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_token_ids_equal_the_plain_tokenizer(vocabularies):
    from tokenizers import Tokenizer

    odd = ["a  b", "  x \n\n y ", "é  b 　c", "<|endoftext|> a", "", None, "it's 'll  \t\n", "Straße ΑΣ Σ İ", "J̌ Ķ",
           "x\x1cy z", "a \x01 b", "\x01", "日本語 テスト a"]
    texts = pa.array(odd + [row[1] for row in made_up_documents()])
    for kind, given, same in ((WordEncoder, "word_bpe_49k.json", "word_bpe_49k.json"),
                              (ByteEncoder, "byte_bpe_50k.tiktoken", "byte_bpe_50k.json")):
        plain = Tokenizer.from_file(os.path.join(vocabularies, same))
        plain.encode_special_tokens = True
        ids, bounds = kind(os.path.join(vocabularies, given)).encode(texts)
        for i, text in enumerate(texts.to_pylist()):
            assert plain.encode(text or "", add_special_tokens=False).ids == ids[bounds[i]:bounds[i + 1]].tolist()


def test_measures_count_what_they_say(docs, empty):
    got = collections.Counter(tuple(r) for r in quality_ledger.measure(docs, keep=["doc_id"])
                              .select("doc_id", *quality_ledger.MEASURES[:5]).collect())
    want = collections.Counter()
    for doc_id, text, _ in made_up_documents():
        words = WORD.findall(text or "")
        runs = collections.defaultdict(list)
        for i in range(len(words) - 7):
            runs[tuple(words[i:i + 8])].append(i)
        covered = {i + k for places in runs.values() if len(places) > 1 for i in places for k in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        want[doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
             len(lines) - len(set(lines)), len(covered)] += 1
    assert got == want
    assert quality_ledger.ledger(quality_ledger.measure(empty)).count() == 0


def test_ablations_tell_what_a_rule_alone_rejects(docs):
    entries = quality_ledger.ledger(quality_ledger.measure(docs)).persist()
    rejected = entries.where(~quality_ledger.passes("base")).count()
    rows = {r["rule"]: r for r in quality_ledger.ablations(entries).where("policy = 'base'").collect()}
    both = entries.where("n_words < 20 and 100 * n_repeat_words > 30 * n_words").count()
    assert sum(r["regained_documents"] for r in rows.values()) == rejected - both
    assert rows["few_words"]["failed_documents"] == entries.where("n_words < 20").count()


def test_ledger_jobs_equal_plain_counting(spark, sf_small):
    """Policies and ablations of a whole table, against the rules in plain Python."""
    judged = [r.asDict() for r in quality_ledger.document_quality(spark, sf_small).collect()]
    texts = dict(spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect())
    assert len(judged) == len(texts)
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for row in judged:
        text, n = texts[row["doc_id"]] or "", row["n_words"]
        lines = [line for line in text.split("\n") if WORD.search(line)]
        letters = [c for c in text if c.isascii() and c.isalpha()]
        fails = {"few_words": n < 20, "repeated_runs": 100 * row["n_repeat_words"] > 30 * n,
                 "many_symbols": 10 * row["n_symbols"] > 2 * n,
                 "repeated_lines": len(lines) >= 4 and 100 * (len(lines) - len(set(lines))) > 50 * len(lines),
                 "mostly_capitals": len(letters) >= 20 and 100 * sum(c.isupper() for c in letters) > 60 * len(letters),
                 "short_words": 10 * row["word_chars"] < 15 * n, "long_words": row["word_chars"] > 30 * n}
        for policy, rules in quality_ledger.POLICIES.items():
            failed = [rule for rule in rules if fails[rule]]
            assert row["base_failed" if policy == "base" else "kept"] == (bool(failed) == (policy == "base"))
            for rule in rules:
                alone = failed == [rule]
                found = want[policy, rule]
                found[:] = [a + b for a, b in zip(found, (rule in failed, n * (rule in failed), alone, n * alone))]
    assert {(r[0], r[1]): list(r[2:]) for r in quality_ledger.rule_ablations(spark, sf_small).collect()} == want


def test_lines_of_many_documents_go(docs, empty):
    got = collections.Counter((r.doc_id, r.text, r.n_dropped) for r in line_dedup.drop_shared_lines(docs, 10).collect())
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(SMALL)
    seen = collections.defaultdict(set)
    for doc_id, text, _ in made_up_documents():
        for line in (text or "").split("\n"):
            seen[key(line)].add(doc_id)
    want = collections.Counter()
    for doc_id, text, _ in made_up_documents():
        lines = (text or "").split("\n")
        left = [x for x in lines if not key(x) or len(seen[key(x)]) < 10]
        want[doc_id, "\n".join(left), len(lines) - len(left)] += 1
    assert got == want and sum(n for (_, _, n) in want) >= 60
    assert line_dedup.drop_shared_lines(empty).count() == 0


def test_one_of_many_copies_is_left(spark):
    rows = [(i, "one two three\nfour five six") for i in range(12)] + [(20 + i, f"menu\ntext number{i}") for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.drop_shared_lines(spark, docs, ""), "")
    assert {tuple(r) for r in left.collect()} == {rows[0]} | {(20 + i, f"text number{i}") for i in range(10)}


def test_near_duplicates_equal_brute_force(docs, empty):
    rows, sets = made_up_documents(), []
    for _, text, _ in rows:
        words = WORD.findall((text or "").translate(SMALL))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 75 * len(one | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = collections.Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))
    found = near_duplicates.near_duplicate_groups(docs)
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == want
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns
    wordless = sum(not s for s in sets)
    assert left.count() == len({g for g, s in zip(group, sets) if s}) + wordless
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_near_duplicates_among_many_texts_around_one_passage(spark):
    # Made-up texts: any two have 84 of 116 runs in common, the two of a pair 87 of 113.
    passage, rows = " ".join(f"form{i}" for i in range(88)), []
    for i in range(3000):
        start = f"pair{i // 2}" if i < 60 else f"own{i}"
        rows.append((i, " ".join([passage, *(f"{start}w{k}" for k in range(3)), *(f"own{i}x{k}" for k in range(13))])))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 if i < 60 else i for i in range(3000)}


def test_components_of_a_long_chain(spark):
    links = spark.range(40).selectExpr("id as one", "id + 1 as two").union(spark.createDataFrame([(99, 98)], "one long, two long"))
    found = near_duplicates.components(links).collect()
    groups = collections.defaultdict(set)
    for row in found:
        groups[row.component].add(row.node)
    assert sorted(map(sorted, groups.values())) == [list(range(41)), [98, 99]]


def test_mix_meets_its_targets(docs, empty):
    mixed = source_mix.mix(docs).persist()
    assert mixed.count() == len(made_up_documents()) and mixed.where("copies > 2").isEmpty()
    total = mixed.agg(F.sum("size")).first()[0]
    sums = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"),
                                       F.max("size").alias("most"), F.first("source_size").alias("own")).collect()
    assert sum(r.target for r in sums) == pytest.approx(1.5 * total)
    for r in sums:
        assert r.target <= 2 * r.own + 1e-6 and abs(r.taken - r.target) <= r.most
    again = source_mix.mix(docs.repartition(5))
    assert sorted(map(str, again.select("doc_id", "copies").collect())) == sorted(map(str, mixed.select("doc_id", "copies").collect()))
    assert source_mix.mix(empty).count() == 0


def test_chats_read_back_as_given(spark):
    control = "</s>[INST] \\ <|start|>user<|message|> <<SYS>>\n\\<|end|>"
    rows = [(1, 1, "assistant", control), (1, 0, "user", "hi"), (1, None, None, None), (None, 0, "assistant", ""), (1, 0, "user", "hi")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(messages).collect()}
    told = f"user\nhi\nuser\nhi\nassistant\n{control}\n\n\n"
    assert got[1].turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
    assert (got[1].n_turns, got[1].loss_chars) == (4, len(control))
    assert got[1].loss_sha256 == hashlib.sha256(control.encode()).hexdigest() and got[None].loss_chars == 0
    assert chat_format.conversation_digests(messages.where("false")).count() == 0


def test_attachments_become_ordered_placeholders(spark):
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None),
             ("text", " and ", None, None, None, None, None), ("audio", None, "b.ogg", None, None, 2.0, None),
             ("document", None, "c.pdf", None, None, None, 3)]
    messages = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    row = chat_format.format_conversations(messages).first()
    assert row.formatted == "<|start|>user<|message|>see <|image|> and <|audio|><|document|><|end|>"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 3), ("audio", "b.ogg", 25), ("document", "c.pdf", 3072)]
    assert row.n_tokens_attached == 3100


def fewest_sequences(counts):
    """A number of sequences that no packing can go below. Pieces of over half a sequence
    stand apart; those of at least ``small`` that do not fit beside them need more."""
    capacity, lengths, least = len(counts) - 1, np.arange(len(counts)), 0
    for small in range(capacity // 2 + 1):
        large, middle = lengths > capacity - small, (lengths > capacity // 2) & (lengths <= capacity - small)
        rest = (lengths >= small) & (lengths <= capacity // 2)
        room = counts[middle].sum() * capacity - (counts * lengths)[middle].sum()
        more = max(0, -(-((counts * lengths)[rest].sum() - room) // capacity))
        least = max(least, counts[large].sum() + counts[middle].sum() + more)
    return least


@pytest.mark.parametrize("seed", range(3))
def test_packing_plan_places_every_piece(seed):
    rng = np.random.default_rng(seed)
    counts = np.zeros(65, dtype=np.int64)
    counts[1:] = rng.integers(0, 50, 64)
    used, sequences = np.zeros_like(counts), 0
    for filling, times in packing.plan(counts):
        assert sum(filling) <= 64
        np.add.at(used, filling, times)
        sequences += times
    assert (used == counts).all()
    assert sequences <= 1.03 * fewest_sequences(counts) + 1


def test_packed_pieces_hold_all_ids(docs, empty, vocabularies):
    pieces = packing.token_pieces(docs, packing.vocabulary_file(vocabularies), 256)
    packed = packing.pack(pieces, ["doc_id", "piece", "ids"], 256).persist()
    places = collections.defaultdict(list)
    for r in packed.collect():
        places[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length <= 1024
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.sequences(packed).agg(F.sum(F.octet_length("ids"))).first()[0] == 4 * packed.agg(F.sum("length")).first()[0]
    assert packing.pack_tokens(empty, packing.vocabulary_file(vocabularies)).count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, 1, 2, 4, 8, 16, 32, 64, 128, 256])
    lengths = token_files.code_lengths(counts, longest=5)
    assert lengths[0] == 0 and lengths.max() <= 5 and sum(0.5 ** n for n in lengths[1:].tolist()) == 1
    assert token_files.code_lengths(counts).tolist() == [0, 8, 8, 7, 6, 5, 4, 3, 2, 1]


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 5000])
def test_codes_read_back(size):
    ids = np.random.default_rng(size).zipf(1.3, size).clip(max=60000)
    code = token_files.Code(token_files.code_lengths(np.bincount(np.append(ids, 3))))
    assert (code.read(*code.write(ids), size) == ids).all()


def test_token_files_hold_all_documents_in_order(spark, docs, empty, vocabularies):
    path = token_files.vocabulary_file(vocabularies)
    tokens = token_files.tokenized(docs, path)
    found = token_files.read_files(token_files.write_files(tokens, new_folder(spark, "test"))).orderBy("start").collect()
    want = collections.Counter((r.doc_id, np.frombuffer(r.ids, "<u2").astype("<u4").tobytes()) for r in tokens.collect())
    assert collections.Counter((r.doc_id, bytes(r.ids)) for r in found) == want
    ids = [r.doc_id for r in found]
    assert ids == sorted(ids, key=lambda x: (x is not None, x or 0))
    assert [r.start for r in found] == np.cumsum([0] + [len(r.ids) // 4 for r in found])[:-1].tolist()
    assert token_files.read_files(token_files.write_files(token_files.tokenized(empty, path), new_folder(spark, "test"))).count() == 0


def test_digest_is_that_of_the_payload_read():
    # The payload is deliberately another than the one that the header's digest was made of.
    written = b"".join(warc._capture("x", 1, "http://a.org/", b"damaged", hashlib.sha1(b"correct").hexdigest(), None))
    response = next(r for r in warc.records_of(io.BytesIO(written)) if r["record_type"] == "response")
    assert response["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(b"damaged").digest()).decode()


def test_archives_read_back(spark):
    rows = [(3, "http://a.b/c\r\nX: y", "same"), (1, "https://a.b", "same"), (2, None, None), (4, "x", ""), (5, "http://é/", "é"),
            (5, "http://é/", "é"), (None, "http://n/", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = warc.read_records(warc.write_archives(pages, new_folder(spark, "test")))
    found = warc.captures(records).collect()
    first = {"same": 1, "": 2, "é": 5}
    got = collections.Counter((r.metadata.fields.get("page_id"), r.response.record_type, r.response.payload_digest[5:],
                               r.response.payload_bytes, r.metadata.fields.get("revisits_page_id")) for r in found)
    want = collections.Counter()
    for page_id, _, html in rows:
        payload, of = (html or "").encode(), first[html or ""]
        want[None if page_id is None else str(page_id), "response" if of == page_id else "revisit",
             base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload), None if of == page_id else str(of)] += 1
    assert got == want and all(r.request is not None for r in found)
    assert warc.captures(warc.read_records(warc.write_archives(pages.where("false"), new_folder(spark, "test")))).count() == 0


def test_nearest_vectors_are_found(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.standard_normal(16) for i in range(1500)}
    for i in range(700, 900):
        vectors[i] = vectors[700]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (None, [1.0] * 16), (5003, [1.0, None]), (5, vectors[5].tolist())]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, df.where("vec_id % 100 = 0")).collect()
    ids, matrix, hits = np.array(list(vectors)), np.stack(list(vectors.values())), 0
    for query in range(0, 1500, 100):
        distance = np.sqrt(((matrix - vectors[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((ids, distance)) if i != query][:10]
        rows = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 11))
        hits += len({r.vec_id for r in rows} & {int(i) for i in best})
    assert hits >= 0.9 * 150
    assert neighbours.nearest(df.where("false"), df.where("false")).count() == 0


def test_urls_follow_rules_then_templates(spark):
    rows = ["http://WWW.Example.com/en/1?x#y", "http://a.example.com/en/", "http://b.net/es/1", "http://b.org", "nothing", None,
            "http://x.com?q=/en/"]
    urls = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(rows)], "page_id long, url string, host string")
    got = [tuple(r)[2:] for r in url_templates.judge(urls).orderBy("page_id").collect()]
    assert got == [("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.example.com", "/en/", "example.com/en/", "block"),
                   ("b.net", "/es/1", "net/es/", "block"), ("b.org", "", None, "allow"), ("", "", None, "allow"),
                   ("", "", None, "allow"), ("x.com", "", None, "allow")]
    assert url_templates.judge(urls.where("false")).count() == 0


def test_templates_merge_what_is_alike(spark):
    rows = [("h.net", f"/{s}/{i}/p{i % 7}", bad) for s, bad in (("a", 1), ("c", 0), ("d", None)) for i in range(40)]
    kinds = url_templates.templates(spark.createDataFrame(rows, "host string, path string, bad int"))
    assert {tuple(r.segments) for r in url_templates.rejected_kinds(kinds).collect()} == {("a", "*", "p*")}


def test_labels_do_not_reject_unlabelled_siblings(spark):
    rows = [(f"http://h.net/{s}/{i}",) for s in ("es", "fr") for i in range(30)]
    rows += [(f"http://h.net/topic-{chr(97 + i // 26)}{chr(97 + i % 26)}/1",) for i in range(150)] + [("http://h.net/123/1",)]
    found = url_templates.judge(spark.createDataFrame(rows, "url string")).groupBy("rule", "verdict").count().collect()
    assert {tuple(r) for r in found} == {("net/es/", "block", 30), ("net/fr/", "block", 30), (None, "allow", 151)}


def test_counts_of_runs_rule_out_no_link():
    draw = np.random.default_rng(5)
    for size in (1, 3, 40, 400, 90_000):
        one = np.unique(draw.integers(0, 1 << 64, size, dtype=np.uint64))
        for other in (0, size // 8, size // 7, size // 4):
            two = np.unique(np.concatenate([one[other:], draw.integers(0, 1 << 64, other, dtype=np.uint64)]))
            common = len(np.intersect1d(one, two))
            x, y = (near_duplicates._counts(runs, np.array([0, len(runs)])).reshape(1, -1) for runs in (one, two))
            if 100 * common >= 75 * (len(one) + len(two) - common):
                assert near_duplicates.may_be_linked(x, y, 75).all()
    few = [near_duplicates._counts(draw.integers(0, 1 << 64, 50, dtype=np.uint64), np.array([0, 50])).reshape(1, -1)
           for _ in range(2)]
    assert not near_duplicates.may_be_linked(*few, 75).any()
