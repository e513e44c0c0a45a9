"""Each corpus operator against a plain version on small rows, odd ones included.

All texts, numbers and addresses are made up for these tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagsmith.llm import (decontamination, mixing, near_duplicates, personal_data, quotations, sharding, token_counts,
                          token_files, topk_search, toxicity)
from tagsmith.llm.tokenizing import TextEncoder, tokenizer_json

DOCS = "doc_id long, text string, source string, size string, score string"
WORDS = [f"{a}{b}" for a in ("ba", "ko", "li", "mu", "né", "pa") for b in ("ra", "ti", "vo", "zu", "ße")]


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(9)) * (rng.random() < 0.1) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, short, repeated and very long texts, with extra columns whose names operators also use."""
    texts = [None, "", "one", " \n\t ", "one two three", "ONE two\tthree", prose(30_000, 1), prose(60, 2), prose(60, 2) + " end",
             prose(60, 2), *(prose(40, i) for i in range(10, 40)), "<|endoftext|> 日本   語 \n \n x  "]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).persist()


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(2)]) for i in range(300)]
    rows += [(300, None), (400, [1.0, None] * 3), (500, [float("nan")] * 6), (600, [float("inf")] * 6), (700, [1.0]),
             (800, rows[5][1]), (900, [0.0] * 6), (901, rows[5][1]), (901, rows[5][1])]
    vectors = topk_search.scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = {tuple(r) for r in topk_search.top_k(vectors, F.col("vec_id") % 100 == 0).collect()}
    known = {i: np.floor(np.array(v, "f4").astype("f8") * 1024).astype("i8") for i, v in rows
             if v and None not in v and np.isfinite(v).all()}
    want = set()
    for i, query in known.items():
        if i % 100 == 0:
            best = sorted((-int(query @ v), j) for j, v in known.items() if j != i and len(v) == len(query))[:10]
            want |= {(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)}
    assert got == want


def test_scores_beyond_64_bits_do_not_wrap(spark):
    rows = spark.createDataFrame([(0, [2 ** 40]), (1, [2 ** 40]), (2, [-2 ** 40])], "vec_id long, vector array<long>")
    got = topk_search.top_k(rows, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 2 ** 63 - 1), (2, 1 - 2 ** 63)]


def test_personal_data_spans(spark):
    text = ("é😀 mail a.b@x-y.org.de_c@d.e, 1.2.3.4.5.6.7.255 and 1.2.3.256; card 4111 1111 1111 1111 not 4111111111111112, "
            "+1 (555) 010-9999 +12; iban DE89 3704 0044 0532 0130 00 DE88 3704 0044 0532 0130 01. SSN 078-05-1120." + " fine" * 20 + " 078-05-1121")
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "9" * 200_000 + "a" * 200_000)], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.found] for r in personal_data.find_personal_data(rows).collect()}
    assert found == {2: [], 3: [], 4: [], 1: [
        ("email", "a.b@x-y.org.de"), ("email", "_c@d.e"), ("ip", "1.2.3.4"), ("ip", "5.6.7.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"), ("iban", "DE89 3704 0044 0532 0130 00"), ("ssn", "078-05-1120")]}


def test_account_numbers_end_where_their_country_says(spark):
    # Published sample numbers, not real accounts.
    known = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "SE4550000000058398257466", "NO93 8601 1117 947"]
    text = f"{known[0]} BIC {known[1]} 2024 {known[2]} {known[0]} {known[3]} AB ES91 2100 0418 4502 0005 1333 OK"
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [text[s.start:s.end] for s in row.found if s.kind == "iban"] == [*known[:3], known[0], known[3]]


def library_ids(texts: list[str | None]) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_packing_a_frame_takes_little_memory():
    ids = [np.random.default_rng(4).integers(0, 50_000, token_files.FRAME_IDS).astype("<u4")]
    tracemalloc.start()
    token_files.Frame(token_files.write_frame([1], ids)).ids()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * ids[0].nbytes


def test_encoder_keeps_the_words_that_come_up_again(monkeypatch):
    encoder, encoded = TextEncoder(tokenizer_json(), max_words=300), []
    ids = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: encoded.extend(texts) or ids(texts))
    for i in range(20):
        encoder.encode([" common words stay" + "".join(f" rare{i}x{j}" for j in range(50))])
    assert sum(text.count(" common") for text in encoded) == 1


def test_encoder_remembers_a_large_vocabulary(monkeypatch):
    encoder, encoded = TextEncoder(tokenizer_json()), []
    ids = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: encoded.append(len(texts)) or ids(texts))
    words = [" " + "".join(x) for x in itertools.product("abcdefghijklmnopqrstuvwx", repeat=4)]  # made up, all different
    texts = ["".join(words[i:i + 50_000]) for i in range(0, 300_000, 50_000)]
    first = [encoder.encode([text])[0].tolist() for text in texts]
    encoded.clear()
    assert [encoder.encode([text])[0].tolist() for text in texts] == first
    assert not sum(encoded)


def test_encoder_knows_a_word_whatever_follows_it(monkeypatch):
    encoder, encoded = TextEncoder(tokenizer_json()), []
    ids = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: encoded.extend(texts) or ids(texts))
    text = "One word, a word. A word\nword! (word) word's word?\n\nword; 'tis word\n word"
    assert encoder.encode([text])[0].tolist() == library_ids([text])[0]
    assert "".join(encoded).count(" word") == 1


def test_token_files_hold_what_the_tokenizer_gives(docs):
    rows = docs.orderBy("doc_id").collect()
    got, start = token_files.encode_corpus(docs).orderBy("doc_id").collect(), 0
    assert len(got) == len(rows)
    for row, doc, ids in zip(got, rows, library_ids([r.text for r in rows])):
        data = np.array([*ids, 0], "<u4")
        assert tuple(row) == (doc.doc_id, start, len(data), zlib.crc32(data.tobytes()))
        start += len(data)
    assert token_files.encode_corpus(docs.limit(0)).count() == 0


def test_remembered_words_give_what_whole_texts_give():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer_json())
    rng = random.Random(5)
    signs = [" ", " ", " ", "\n", "\t", "\x1c", "\x85", "\u00a0", "\u2009", "\u3000", "a", "b", "é", "„", "¿", "«", "日", "9", "'s", ".",
             "<|endoftext|>", "Ġ"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(12))) for _ in range(5_000)]
    for max_words in (50, 1_000_000):
        encoder = TextEncoder(tokenizer_json(), max_words)
        for part in ([], ["", ""], texts[:2_500], texts[2_500:]):
            assert [x.tolist() for x in encoder.encode(part)] == [x.ids for x in plain.encode_batch(part, add_special_tokens=False)]


def test_blocks_round_trip_and_open_in_part():
    rng = np.random.default_rng(5)
    ids = [rng.integers(0, top, n, dtype="u4") for top, n in ((3, 700), (50_000, 1), (2 ** 32 - 1, 999), (1, 256))]
    ids[0][::97] = 4_000_000_000
    frame = token_files.Frame(token_files.write_frame([7, None, -1, 2], ids))
    whole = np.concatenate(ids)
    assert frame.doc_ids == [7, None, -1, 2] and (frame.ids() == whole).all()
    assert (frame.ids(300, 1_100) == whole[300:1_100]).all()


def test_token_totals_for_every_limit(docs):
    lengths = [len(ids) for ids in library_ids([r.text for r in docs.collect()])]
    histogram = token_counts.length_histogram(token_counts.token_lengths(docs, tokenizer_json()))
    got = token_counts.totals_by_limit(histogram).collect()
    assert {r.context_limit for r in got} == set(lengths)
    for r in got:
        within = [n for n in lengths if n <= r.context_limit]
        assert (r.documents_within, r.documents_cut, r.tokens_within) == (len(within), len(lengths) - len(within), sum(within))
        assert r.tokens_kept == sum(min(n, r.context_limit) for n in lengths)


def test_toxicity_learns_new_words_and_keeps_other_columns(spark, docs):
    rng = random.Random(1)
    # "grozl..." is an invented insult that only the labels reveal.
    rows = [(prose(40, i) + (f" grozl{rng.choice(WORDS)} " + prose(9, -i)) * (i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    model = toxicity.fit_toxicity(spark.createDataFrame([*rows, (None, 0), ("x", None)], "text string, label int"))
    new = spark.createDataFrame([(i, prose(40, 10_000 + i) + " grozlxy" * (i % 2)) for i in range(40)], "i int, text string")
    assert all((r.score >= toxicity.THRESHOLD) == bool(r.i % 2) for r in model.score(new).collect())
    scored = model.score(docs.drop("score"))
    assert scored.count() == docs.count() and scored.where("score NOT BETWEEN 0 AND 1 OR score IS NULL").isEmpty()
    assert toxicity.fit_toxicity(new.select("text", F.lit(0).alias("label"))).score(new).where("score > 0").isEmpty()


def test_benchmark_passages_with_changed_slots(spark):
    item = "the train leaves Bergen with 40 boxes and each box in Bergen weighs 7 kg when it is packed by hand at noon"
    same, swapped = f"intro {item} outro", item.replace("Bergen", "Turin").replace("40", "55")
    mixed = item.replace("leaves Bergen", "leaves Turin")
    texts = [same, swapped, mixed, item[:40], None, "", same, prose(3_000, 1)]
    rows = spark.createDataFrame([*enumerate(texts), (0, same)], "doc_id long, text string")
    items = spark.createDataFrame([(5, item), (6, "too short"), (7, None), (5, item)], "item_id long, text string")
    got = {r.doc_id: r.changed_slots for r in decontamination.find_benchmark_passages(rows, items).collect()}
    assert got == {0: 0, 1: 3, 2: 1, 6: 0}


def test_verbatim_runs_count_whatever_the_slots_say(spark):
    """Against a plain search: 13 words in a row of an item are always found, in any letter case."""
    rng = random.Random(9)
    words = ["Bergen", "Turin", "12", "7", "the", "Old", *WORDS[:12]]
    items = [[rng.choice(words) for _ in range(rng.randrange(14, 45))] for _ in range(12)]
    texts = []
    for i in range(150):
        item = rng.choice(items)
        start = rng.randrange(len(item))
        part = item[start:start + rng.randrange(8, 40)]
        part[rng.randrange(len(part))] = rng.choice(words)
        texts.append([*prose(5, i).split(), *(w.upper() if i % 3 == 0 else w for w in part), *prose(5, -i).split()])

    def caseless(sequence):
        return [re.sub("ß", "ss", w.lower()) for w in sequence]

    def shared(text, item):
        text, item = caseless(re.findall(r"[0-9]+|[^\W\d_]+", " ".join(text))), caseless(item)
        runs = {tuple(item[i:i + 13]) for i in range(len(item) - 12)}
        return any(tuple(text[i:i + 13]) in runs for i in range(len(text) - 12))

    found = decontamination.find_benchmark_passages(
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    want = {(i, j) for i, text in enumerate(texts) for j, item in enumerate(items) if shared(text, item)}
    assert len(want) > 40 and want <= {(r.doc_id, r.item_id) for r in found.collect()}


def test_benchmark_passages_in_any_letter_case(spark):
    item = "The old Straße to Bergen has 12 bends. Each bend has a name. Most names in Bergen are older than the road itself"
    rows = spark.createDataFrame([(0, f"X {item.upper()} Y"), (1, item.lower()), (2, item.title()), (3, item[:40].upper())],
                                 "doc_id long, text string")
    found = decontamination.find_benchmark_passages(rows, spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert {(r.doc_id, r.matched_words, r.changed_slots) for r in found.collect()} == {(i, 23, 0) for i in range(3)}


def test_benchmark_items_of_numbers_and_names_or_few_words(spark):
    items = ["Anna 12, Ben 15, Carl 18, Dora 21, Emil 24, Fay 27, Gus 30, Hal 33", "What is 17 times 23?", "Ann 3 Ben 4 Cy 5 Di 6 Ed"]
    changed = [items[0].replace("15", "16").replace("24", "25"), "What is 17 times 24?", "Ann 3 Ben 4 Cy 5 Di 7 Ed"]
    texts = [*(f"{prose(20, i)} {t} {prose(20, -i)}" for i, t in enumerate(items + changed)), items[1].upper(), "What is 17"]
    found = decontamination.find_benchmark_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                                    spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.matched_words) for r in found.collect()} == {(0, 0, 16), (1, 1, 5), (2, 2, 9), (6, 1, 5)}


def brute_groups(texts: list[str | None], size: int) -> list[tuple[int, int]]:
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def edited(text: str, changes: int, seed: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(99)}"
    return " ".join(words)


@pytest.mark.parametrize("sizes", [{}, {"LIST_MEMBERS": 7, "GROUP_MEMBERS": 5}, {"LIST_MEMBERS": 3, "GROUP_SHINGLES": 900}],
                         ids=["whole groups", "parts by members", "parts by shingles"])
def test_near_duplicates_match_brute_force(spark, docs, monkeypatch, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(near_duplicates, name, size)
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    texts += [edited(prose(150, 77), i % 9, i) for i in range(60)]
    chain = prose(250, 78).split(" ")  # each text is close to the next one alone
    texts += [" ".join(chain[6 * i:6 * i + 100]) for i in range(25)]
    texts += [f"{prose(60, 79)} {prose(20, i)}" for i in range(300, 330)]  # a common passage, not close enough
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.group_near_duplicates(rows, words=4).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == brute_groups(texts, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_conversations_from_quotes(spark):
    rows = [(1, "Hello all"), (2, "Fine\n> hello  ALL"), (3, "Good\n> Fine\n>> Hello all"), (4, None), (5, "New topic\nsecond line"),
            (6, "yes\n> second line"), (7, "> nobody wrote this"), (2, "Fine\n> hello  ALL")]
    got = quotations.build_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert [tuple(r) for r in got] == [(1, 0, 1, None, "Hello all"), (1, 1, 2, 1, "Fine"), (1, 2, 3, 2, "Good"), (4, 0, 4, None, ""),
                                       (5, 0, 5, None, "New topic\nsecond line"), (5, 1, 6, 5, "yes"), (7, 0, 7, None, "")]


def test_ring_fills_shards_evenly_and_moves_few(spark):
    rows = spark.range(5_000).select(F.when(F.col("id") > 1_500, F.col("id")).alias("k"))  # a third share one key
    old, new = ([r for r in sharding.shard_by_ring(rows, ["k"], n).collect()] for n in (10, 11))
    for dealt, n in ((old, 10), (new, 11)):
        slots = [sorted(r.slot for r in dealt if r.shard == s) for s in range(n)]
        assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    before = {r.k: r.shard for r in old if r.k}
    assert sum(before[r.k] != r.shard for r in new if r.k) < 0.5 * len(before)
    assert sharding.shard_by_ring(rows.limit(0), ["k"], 3).count() == 0


def plain_targets(sizes: list[int]) -> list[float]:
    weights, targets, left = [(5, 2, 1)[i % 3] for i in range(len(sizes))], [0.0] * len(sizes), set(range(len(sizes)))
    words = 1.5 * sum(sizes)
    while left:
        share = words / sum(weights[i] for i in left)
        full = {i for i in left if 2 * sizes[i] < share * weights[i]}
        for i in full or left:
            targets[i] = 2.0 * sizes[i] if full else share * weights[i]
        words, left = words - sum(2 * sizes[i] for i in full), left - full if full else set()
    return targets


def test_mix_reaches_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "ü", "Z", None]), rng.choice([0, 3, 40, 200])) for i in range(3_000)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix_sources(frame, ["doc_id"], n_shards=5).collect()
    names = sorted({r[1] for r in rows}, key=lambda s: (s is None, s or ""))
    want = dict(zip(names, plain_targets([sum(r[2] for r in rows if r[1] == s) for s in names])))
    assert len(got) == len(rows)
    for s in names:
        own = [r for r in got if r.source == s]
        assert own[0].target == pytest.approx(want[s])
        assert abs(sum(r["size"] * len(r.draws) for r in own) - want[s]) <= 100
    assert max(len(r.draws) for r in got) <= 2 and {d.output_shard for r in got for d in r.draws} == set(range(5))
    again = mixing.mix_sources(frame.repartition(7), ["doc_id"], n_shards=5).collect()
    assert {(r.doc_id, str(r.draws)) for r in again} == {(r.doc_id, str(r.draws)) for r in got}
    assert mixing.mix_sources(frame.limit(0), ["doc_id"]).count() == 0


def test_mix_shuffles_every_shard(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_CELL_ROWS", 20)
    frame = spark.range(2_000).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("string").alias("source"), F.lit(9).alias("size"))
    got = mixing.rank_draws(mixing.mix_sources(frame, ["doc_id"], n_shards=4), 4).collect()
    assert len(got) == 2_000 and all(len(r.ranks) == len(r.draws) for r in got)
    for shard in range(4):
        dealt = sorted((d.place, rank) for r in got for d, rank in zip(r.draws, r.ranks) if d.output_shard == shard)
        assert dealt and [rank for _, rank in dealt] == list(range(len(dealt)))
