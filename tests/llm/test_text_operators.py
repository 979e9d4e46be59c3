"""The text operators against brute force and exact round trips, on small
made-up texts with odd rows: NULL, empty, one word, repeats, very long."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from eventlens.llm import id_coder, sharding
from eventlens.llm.common import free_shuffles
from eventlens.llm.line_dedup import candidates, dedup_lines, distinct_lines, postings
from eventlens.llm.mixing import mix_sources
from eventlens.llm.near_duplicates import near_duplicates
from eventlens.llm.neighbours import nearest_vectors
from eventlens.llm.piece_encoding import PieceEncoder, PieceModel, encode_pieces
from eventlens.llm.quality_rules import fit_cutoffs, judge, judge_documents, measure
from eventlens.llm.repeated_passages import remove_repeats
from eventlens.llm.token_files import part_encoder, read_token_files, write_token_files
from eventlens.llm.tool_calls import link_tool_calls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string"


def _texts() -> list[str | None]:
    """Made-up texts with exact and near copies, shared lines and odd rows."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 7)))
    texts = ["\n".join(" ".join(word() for _ in range(draw.randint(1, 40))) for _ in range(4)) for _ in range(40)]
    for i in range(0, 20, 2):
        changed = texts[i].split(" ")
        changed[len(changed) // 2] = "changed"
        texts += [texts[i], " ".join(changed), texts[i + 1][:150] + " " + word()]
    texts.append(" ".join(word() for _ in range(20_000)))
    return texts + [None, "", " \n\t ", "one", "ONE", "one two", "é ü 🙂  ñ", "a b a b a b a b", "x\n\nx\n x",
                    "a <|endoftext|>b <|endoftext|>  c<|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_measures_match_plain_counting(docs, texts):
    got = _by_id(measure(docs))
    for i, text in texts.items():
        words = WORD.findall(text or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].n_dup_lines) == (
            len(words), sum(map(len, words)), len(again), len(lines) - len(set(lines))
        )


def test_cutoffs_need_proof(spark):
    """Made-up labels: 3,000 good documents prove a cutoff, 20 don't."""
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(i, text, "en", 1) for i in range(3000)] + [(i, text, "de", 1) for i in range(20)]
    measured = measure(spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int"))
    cutoffs = fit_cutoffs(measured)
    found = {(r.stratum, r.rule): r.cutoff for r in cutoffs.collect()}
    assert {s for s, _ in found} == {"en"} and found["en", "symbol_share"] == 0.01
    bad = measure(spark.createDataFrame([(1, text + " ###", "en"), (2, text + " ###", "de"), (3, text, None)], "doc_id long, text string, lang string"))
    assert {i: r.kept for i, r in _by_id(judge(bad, cutoffs)).items()} == {1: False, 2: True, 3: True}


def test_rare_languages_get_cutoffs_from_all_their_labels(spark):
    """Made-up labels: 1,600 good documents prove a cutoff, however many labels
    another language has."""
    text = " ".join(f"word{i}" for i in range(60))
    lang = "if(id < 1600 or id = 70000, 'is', 'en') as lang"
    docs = spark.range(70_001).selectExpr("id as doc_id", f"if(id = 70000, '{text} ### ###', '{text}') as text", lang)
    labels = spark.range(70_000).selectExpr("id as doc_id", "1 as quality")
    assert [r.doc_id for r in judge_documents(docs, labels).where("not kept").collect()] == [70_000]


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, texts, words, percent):
    sets = {}
    for i, text in texts.items():
        own = WORD.findall((text or "").lower())
        size = min(words, len(own))
        sets[i] = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in range(i):
                if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = _by_id(near_duplicates(docs, words, percent))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets
    }


def test_near_copies_in_a_large_family_are_found(spark):
    """Made-up documents from one template: all resemble each other just below
    the threshold, and only every fiftieth has a near copy."""
    template = [f"common{i}" for i in range(90)]
    rows = [(i, " ".join(template + [f"own{i}x{k}" for k in range(10)])) for i in range(3000)]
    for i in range(0, 3000, 50):
        same = 6 + i // 50 % 4
        rows.append((3000 + i, " ".join(template + [f"own{i}x{k}" for k in range(same)] + [f"new{i}x{k}" for k in range(10 - same)])))
    got = _by_id(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 1, 90))
    assert {i: r.component_id for i, r in got.items()} == {i: i - 3000 if i >= 3000 else i for i, _ in rows}


def test_line_dedup_matches_all_pairs(docs, texts):
    seen, want = [], {}
    for i, text in texts.items():
        kept = []
        for line in (text or "").split("\n"):
            own = set(WORD.findall(line))
            if not any(own and 5 * len(own & s) >= 4 * len(own | s) for s in seen):
                kept.append(line)
            if own:
                seen.append(own)
        want[i] = None if text is None else "\n".join(kept)
    assert {i: r.text for i, r in _by_id(dedup_lines(docs)).items()} == want


def test_line_dedup_keeps_rows_of_one_id_apart(spark):
    rows = [(1, "a b c\nd e f", 7), (1, "a b c\ng h i", 8), (1, "a b c\ng h i", 8), (2, "g h i\n\nj", 9), (None, "k l", 1), (3, "k l\nd e f", 2), (4, None, 3)]
    got = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string, version int").repartition(3)).collect()
    texts = Counter((r.doc_id, r.text, r.version, r.n_lines, r.n_removed) for r in got)
    # Of the two texts with id 1, the one with the smaller hash counts as the earlier one.
    first = texts[(1, "a b c\nd e f", 7, 2, 0)]
    assert texts == {
        (1, "a b c\nd e f" if first else "d e f", 7, 2, 1 - first): 1,
        (1, "g h i" if first else "a b c\ng h i", 8, 2, first): 2,
        (2, "\nj", 9, 2, 1): 1, (None, "k l", 1, 1, 0): 1, (3, "", 2, 2, 2): 1, (4, None, 3, 0, 0): 1,
    }


def test_line_plans_do_not_spell_out_word_levels(spark, capsys):
    """Spark's driver keeps the text of each plan; a table in it fills its memory."""
    distinct_lines(spark.createDataFrame([(1, "a b c\na b d")], "doc_id long, text string"), 80).explain(True)
    assert 0 < len(capsys.readouterr().out) < 100_000


def test_bitmaps_tell_long_lines_apart(spark):
    """Made-up lines of 100 words each: two of the same words but five, and
    one of other words."""
    lines = [[f"{name}{i}" for i in range(100)] for name in ("one", "two")]
    rows = [(1, " ".join(lines[0])), (2, " ".join(lines[1])), (3, " ".join(lines[0][:95] + lines[1][:5]))]
    found = distinct_lines(spark.createDataFrame(rows, "doc_id long, text string"), 80)
    bits = [r.bits & (1 << 64) - 1 for r in found.orderBy("doc_id").collect()]
    # The most bits in which lines of 100 words differ that share 80 % of all their words.
    assert (bits[0] ^ bits[1]).bit_count() > 22
    assert (bits[0] ^ bits[2]).bit_count() <= 10


def test_long_lines_that_share_a_rare_word_are_no_candidates(spark):
    """Made-up lines of 150 words each that have only one word in common, and a
    near copy of the first."""
    lines = [[f"w{n}x{i}" for i in range(149)] + ["shared"] for n in range(30)]
    texts = [" ".join(line) for line in [*lines, lines[0][5:]]]
    # Every text comes twice with another line, so that no word is unique.
    rows = [(i, f"{text}\n{text} again{i}") for i, text in enumerate(texts)]
    found = distinct_lines(spark.createDataFrame(rows, "doc_id long, text string"), 80)
    met, owner = postings(found), {r.place: r.doc_id for r in found.collect()}
    pairs = {(owner[r.place], owner[r.to_place]) for r in candidates(met, met, 80).collect()}
    assert pairs == {(i, i) for i in range(31)} | {(30, 0)}


def test_repeats_match_plain_search(docs, texts):
    seen, got = set(), _by_id(remove_repeats(docs))
    for i, text in texts.items():
        data, gone = (text or "").encode(), set()
        own = [data[p : p + 50] for p in range(len(data) - 49)]
        for p, piece in enumerate(own):
            if piece in seen:
                gone.update(range(p, p + 50))
        seen.update(own)
        assert bytes(got[i].kept) == bytes(c for p, c in enumerate(data) if p not in gone)
        assert got[i].n_bytes == len(data) and sum(b - a for a, b in got[i].removed) == len(gone)


def test_shuffles_of_finished_steps_are_freed(spark):
    """Once waited for, the files of a dropped result are gone.  Spark itself
    may hold on to the latest query, so another one follows."""
    status = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses()
    for _ in range(2):
        free_shuffles(spark, 1.5)
        time.sleep(1)
    before = status.size()
    spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count().collect()
    assert status.size() > before
    spark.range(1).collect()
    free_shuffles(spark, 1.5)
    time.sleep(1)
    assert status.size() <= before


def test_rows_of_one_id_keep_what_only_they_share(spark):
    """Made-up rows; two of them share an id but not their text."""
    draw = random.Random(3)
    a, b = ("".join(draw.choice("abcdef ") for _ in range(n)) for n in (300, 90))
    rows = [(1, a), (1, b + a), (1, a), (2, "x" + a + b), (3, b)]
    got = [(r.doc_id, bytes(r.kept).decode()) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got) == sorted([(1, a), (1, b + a), (1, a), (2, "x"), (3, "")])


def test_mix_keeps_to_targets(docs):
    rows = mix_sources(docs).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        taken = sum(r.size * r.copies for r in own)
        assert abs(taken - own[0].target) <= max(r.size for r in own) / 2 + 1
        assert own[0].target <= 2 * own[0].source_size and all(r.copies <= 2 for r in own)
    again = {r.doc_id: r.copies for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.copies for r in rows}


def test_shards_move_only_into_a_new_one(spark):
    rows = sharding.assign_shards(spark.range(5000).withColumnRenamed("id", "key"), "key", 8).withColumn(
        "grown", sharding.jump_shard(sharding.F.col("key"), 9)
    ).withColumn("many", sharding.jump_shard(sharding.F.col("key"), 1000)).collect()
    assert all(r.grown in (r.shard, 8) for r in rows) and 0 < sum(r.grown == 8 for r in rows) < 5000 / 6
    for shard in range(8):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    assert {r.many for r in rows} <= set(range(1000))


def test_id_coder_round_trip():
    draw = np.random.default_rng(2)
    blocks = [np.array([], int), np.array([7]), np.zeros(900, int), draw.integers(0, 65536, 500), np.full(70, 65535)]
    data = id_coder.encode_blocks(blocks)
    assert all(map(np.array_equal, blocks, id_coder.decode_blocks(data, [len(b) for b in blocks])))


def test_token_files_give_back_all_ids(spark, docs, texts, scratch):
    from tokenizers import Tokenizer

    json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    write_token_files(docs, json, f"{scratch}/ids")
    tokenizer = Tokenizer.from_str(json)
    got, at = _by_id(read_token_files(spark, f"{scratch}/ids")), 0
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert got[i].ids == ids and got[i].start == at and got[i].n_tokens == len(ids)
        assert got[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)


def test_byte_level_parts_are_encoded_together():
    """Thousands of new parts make few texts to encode, with the ids that the
    library gives whole texts."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    encoder, asked = part_encoder(tokenizer), []
    encode = encoder.encode
    encoder.encode = lambda parts: asked.extend(parts) or encode(parts)
    texts = [" ".join(f"w{i * 50 + k}," for k in range(50)) for i in range(40)]
    texts += ["a  b \n c", " d", "e\n", "f\u0120g h\u00a0 i", "j <|endoftext|> k<|endoftext|>", ""]
    whole = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder(texts)] == whole
    assert len(asked) < 200


def test_pieces_match_the_sentencepiece_library(docs, texts):
    import sentencepiece

    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=str(model))
    got = _by_id(encode_pieces(docs, model.read_bytes()))
    assert all(got[i].ids == library.encode(text or "") and got[i].restored for i, text in texts.items())


def test_texts_that_spell_a_mark_are_not_restored():
    """Parts are decoded once, yet only the texts that hold such a part differ."""
    encode = PieceEncoder(PieceModel.parse(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()))
    texts = ["a b", "a\u2581b c", "b  c \n d", "c a", "", None, " lead and trail "]
    for _ in range(2):
        arrays, restored = encode(texts)
        whole = encode.tokenizer.decode_batch([a.tolist() for a in arrays], skip_special_tokens=False)
        assert restored.tolist() == [(t or "") == w for t, w in zip(texts, whole)] == [i != 1 for i in range(7)]


def test_neighbours_find_nearly_all(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((1500, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, vectors[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_vectors(table, table.where("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for q in range(0, 1500, 50):
        score = unit @ unit[q]
        score[q] = -2
        hits += len({r.vec_id for r in got if r.query_id == q} & set(np.argsort(-score)[:5].tolist()))
    assert hits >= 0.9 * 30 * 5 - 1
    assert next(r.vec_id for r in got if r.query_id == 0 and r["rank"] == 1) == 2003


def test_tool_calls_are_linked_in_order(spark):
    """Made-up calls: a chain, a circle, a wrong argument, a missing result."""
    schema = {"find": {"q": ("string", True), "n": ("integer", False)}}
    calls = [
        (1, "a", 1, "find", '{"q": "x", "n": 2}', []), (1, "b", 3, "find", '{"n": "2"}', ["a"]),
        (1, "c", 5, "find", "no json", ["d"]), (1, "d", 7, "other", "{}", ["c"]), (None, "e", 1, "find", "{}", None),
        (1, "f", 11, "find", '{"q": "x"} and more', []),
    ]
    results = [(1, "a", 2, "found"), (1, "b", 2, "too soon"), (1, "c", 6, None), (1, "z", 9, "whose?")]
    got = {r.call_id: r for r in link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn int, name string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn int, content string"), schema).collect()}
    assert {k: (r.status, r.level) for k, r in got.items()} == {
        "a": ("linked", 0), "b": ("early", 1), "c": ("circular", None), "d": ("no result", None), "z": ("no call", None),
        "e": ("no identifier", None), "f": ("no result", 0),
    }
    assert got["f"].errors == ["not an object"]
    assert got["a"].line == '{"arguments":{"n":2,"q":"x"},"id":"a","name":"find","result":"found"}' and got["a"].errors == []
    assert got["b"].errors == ["missing q", "wrong type n"] and got["c"].errors == ["not an object"] and got["d"].errors == ["unknown tool"]


def test_repeated_and_unnamed_tool_calls_keep_their_rows(spark):
    """Made-up calls: one retried, one sent twice alike, some without a chat or
    identifier."""
    calls = [(1, "a", t, "find", '{"q": "%s"}' % q, []) for t, q in ((1, "x"), (3, "y"), (3, "y"))] + [(1, None, 5, "find", "{}", []), (None, "a", 1, "find", "{}", [])]
    results = [(1, "a", 2, "one"), (1, "a", 4, "two"), (1, None, 6, "three"), (None, "a", 2, "four")]
    got = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn int, name string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn int, content string"), {"find": {"q": ("string", False)}}).collect()
    assert Counter((r.conv_id, r.call_id, r.turn, r.status) for r in got) == {
        (1, "a", 1, "linked"): 1, (1, "a", 3, "repeated"): 2, (1, "a", 4, "repeated"): 1, (1, None, 5, "no identifier"): 1,
        (1, None, 6, "no identifier"): 1, (None, "a", 1, "no identifier"): 1, (None, "a", 2, "no identifier"): 1,
    }
    assert '{"id":"a","result":"two"}' in {r.line for r in got}


def test_empty_tables_stay_empty(spark, docs):
    none = docs.where("false")
    for made in (near_duplicates(none), dedup_lines(none), remove_repeats(none), mix_sources(none), measure(none), sharding.assign_shards(none, "doc_id", 8)):
        assert made.count() == 0
