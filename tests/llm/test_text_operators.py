"""The text operators against brute force, exact round trips and held-out rows, on
small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelkit.llm import components, html_text, personal_data, queries, simhash
from funnelkit.llm.bpe import encode_documents
from funnelkit.llm.components import connected_components
from funnelkit.llm.decontamination import drop_contaminated, find_benchmark_passages
from funnelkit.llm.language_id import UNDETERMINED, identify_languages
from funnelkit.llm.quality_forest import judge_quality, text_statistics
from funnelkit.llm.storage import stored
from funnelkit.llm.substring_dedup import remove_repeated_passages
from funnelkit.llm.token_counts import PieceCounter, count_tokens
from funnelkit.llm.toxicity import classify_toxicity, drop_toxic

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("", "n", "ra", "sul", "via", "do")]
ODD = [None, "", " \n\t", "é", "Σας 12 <|endoftext|> 'S x!", "x" * 5000, "a b c"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    shared = sentence(rng, 60)
    mixed = [f"{sentence(rng, rng.randrange(1, 30))} {shared[k:]} {sentence(rng, 9)}" for k in range(0, 120, 6)]
    return [*ODD, *mixed, mixed[3], mixed[3], *(sentence(rng, 80) for _ in range(20))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with a null id, columns named like results, and several partitions."""
    rows = [(None if i == len(texts) - 1 else i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_encoding_equals_the_tokenizer(docs, texts):
    reference = Tokenizer.from_str(queries.vocabulary())
    found = by_id(encode_documents(docs, queries.vocabulary()))
    for i, text in enumerate(texts[:-1]):
        wanted = reference.encode(text or "", add_special_tokens=False)
        assert found[i]["ids"] == " ".join(map(str, wanted.ids))
        assert found[i]["decoded"] == reference.decode(wanted.ids, skip_special_tokens=False)


def test_piece_counts_equal_greedy_matching(docs, texts):
    counter = PieceCounter(queries.vocabulary())

    def greedy(word: str) -> int:
        symbols, n = counter._symbols(counter.spell(word)), 0
        while symbols:
            size = max(k for k in range(1, len(symbols) + 1) if "".join(symbols[:k]) in counter.spelled)
            symbols, n = symbols[size:], n + 1
        return n

    found = by_id(count_tokens(docs, queries.vocabulary()))
    for i in [*range(5), *range(6, len(texts) - 1)]:
        runs = counter.runs(texts[i] or "")
        assert found[i]["n_tokens"] == sum(1 if r in counter.special else sum(map(greedy, counter.words(r))) for r in runs)


def test_repeated_passages_equal_a_scan_of_all_windows(docs, texts):
    found = by_id(remove_repeated_passages(docs))
    seen = {tuple((texts[-1] or "").split()[k : k + 20]) for k in range(61)}  # a null id comes first
    for i, text in enumerate(texts[:-1]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept"]) == (len(words), sum(gone), kept)
        assert found[i]["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize("parts", [1, 6])
def test_repeated_rows_keep_their_words(spark, parts):
    rng = random.Random(6)
    a, b = sentence(rng, 50), sentence(rng, 50)
    rows = [(3, a), (3, a), (None, b), (None, b), (None, b), (7, f"ka {a}")]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in found) == [(0, 0)] * 3 + [(3, 0)] * 2 + [(7, 50)]


@pytest.mark.parametrize("together", [8_000, 1])
def test_fingerprint_groups_equal_all_pairs(spark, together):
    rng = random.Random(8)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints)[:12]:
        for _ in range(4):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5)))
            prints.add(p)
    signed = [simhash._signed(p) for p in prints]
    parent = {p: p for p in signed}
    for a in signed:
        for b in signed:
            if ((a ^ b) % 2**64).bit_count() <= 3:
                old, new = parent[a], parent[b]
                parent = {k: new if v == old else v for k, v in parent.items()}
    wanted = {frozenset(k for k, v in parent.items() if v == g) for g in set(parent.values())}
    rows = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = connected_components(simhash.fingerprint_links(rows, 3, together)).collect()
    groups = {frozenset(r["node"] for r in found if r["component"] == c) for c in {r["component"] for r in found}}
    assert groups == {g for g in wanted if len(g) > 1}


def test_copies_share_a_group_and_one_stays(docs, texts):
    found = by_id(simhash.group_near_duplicates(docs))
    assert found[0]["fingerprint"] == "0" * 16 and found[1]["component_id"] == found[2]["component_id"] == 0
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r["component_id"] for r in found.values()})


def test_groups_with_null_or_equal_ids_each_keep_a_row(spark):
    rng = random.Random(9)
    several = [sentence(rng, 50) for _ in range(6)]
    rows = [(i, t) for i, t in zip([None, None, None, 4, 4, 5], several) for _ in range(2)]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in kept) == sorted(several)


def test_extra_columns_stay_when_near_duplicates_go(spark):
    names = ["fingerprint", "first_id", "kept_print", "component", "first", "row", "h1", "H2"]
    rows = [(k, "ka lo mi ru", *[f"{n} {k}" for n in names]) for k in (2, 1, 1)] + [(None, None, *names), (None, "", *names)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *[f"{n} string" for n in names]]))
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    found = sorted(map(tuple, kept.collect()), key=lambda r: r[0] is None)
    assert found[0] == rows[1] and found[1] in rows[3:] and len(found) == 2
    assert simhash.keep_one_of_each_group(docs.limit(0)).count() == 0


def test_links_of_a_hub_are_split_over_join_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.files.maxPartitionBytes": "32k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    links = spark.range(1, 60_001, 1, 12).withColumn("other", F.col("id") + 10**6)
    hub = lambda node, own: F.when(F.col("id") % 3 > 0, F.lit(node)).otherwise(F.col(own))
    low, high = links.select(F.col("other").alias("a"), hub(0, "id").alias("b")), links.select(hub(10**9, "other").alias("a"), F.col("id").alias("b"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for step, edges in ((components._to_larger, low), (components._to_smaller, high)):
            moved = step(stored(edges, "hub"))
            moved.collect()
            assert "SortMergeJoin(skew=true)" in moved._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_benchmark_passage_is_found_with_a_changed_word(spark):
    rng = random.Random(2)
    item = sentence(rng, 30).split()
    changed = [w if k not in (9, 20) else "other" for k, w in enumerate(item)]
    rows = [(1, f"{sentence(rng, 40)} {' '.join(changed).upper()}! {sentence(rng, 9)}"), (2, sentence(rng, 90)), (3, None), (4, "")]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "ka")], "item_id long, text string")
    found = find_benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(1, 7)]


def test_clean_rows_stay_beside_a_contaminated_one_with_their_id(spark):
    rng = random.Random(14)
    item, clean = sentence(rng, 30), [sentence(rng, 60) for _ in range(4)]
    rows = [(i, t) for i in (None, 5) for t in (*clean, f"{clean[0]} {item}")]
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    kept = drop_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted(r["text"] for r in kept) == sorted(clean * 2)


def test_short_item_is_found_wherever_it_stands(spark):
    rng = random.Random(13)
    item = sentence(rng, 8)
    rows = [(k, f"{sentence(rng, 20 + k)} {item} {sentence(rng, 20)}") for k in range(8)]
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = find_benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert by_id(found).keys() == set(range(8))


def test_excerpts_of_a_long_item_are_found(spark):
    rng = random.Random(12)
    own = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    item = own(200).split()
    rows = [(k, f"{own(60)} {' '.join(item[7 * k : 7 * k + 25])} {own(60)}") for k in range(20)] + [(99, own(150))]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = by_id(find_benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark))
    assert found.keys() == set(range(20)) and all(r["n_agreeing"] == 25 for r in found.values())


def test_a_long_copy_is_reported_as_a_whole(spark):
    rng = random.Random(15)
    own = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    item = own(300)
    changed = [w if k % 9 else "changed" for k, w in enumerate(item[50:250])]
    docs = [(1, [*own(40), *item, *own(70)]), (2, item[100:]), (3, [*own(90), *changed, *own(5)]), (4, own(9) + item[5:14] + own(9))]
    frame = spark.createDataFrame([(k, " ".join(words)) for k, words in docs], "doc_id long, text string")
    found = find_benchmark_passages(frame, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    sizes = {r["doc_id"]: (r["n_words"], r["n_agreeing"]) for r in found}
    assert sizes == {1: (300, 300), 2: (200, 200), 3: (199, 177)}


def test_patterns_and_tagger_find_personal_data():
    text = "mail a.b@c.example.org or +1 (212) 555-0101 from 10.0.0.1, not 300.1.1.1; card 4111111111111111, not 4111111111111112"
    base, failed = personal_data.pattern_spans(text)
    assert [text[a:b] for _, a, b in base] == ["a.b@c.example.org", "+1 (212) 555-0101", "10.0.0.1", "4111111111111111"]
    assert [text[a:b] for _, a, b in failed] == ["300.1.1.1", "4111111111111112"]
    assert personal_data.mask("ab 1.2.3.4.", [("ip", 3, 10)]) == "ab <ip>."
    rng = np.random.default_rng(1)
    made = [personal_data._varied(rng) for _ in range(900)]
    examples = [(f"ka lo {v} mi"[:64], [(k, 6, 6 + len(v))]) for k, v in made if len(v) < 50]
    tagger = personal_data.fit(examples[100:])
    right = [found == spans for found, (_, spans) in zip(tagger.decode([t for t, _ in examples[:100]]), examples)]
    assert np.mean(right) > 0.8


def test_dates_stay_and_unusual_numbers_go(spark, data_root):
    kept = ["born 1985-03-12 in", "from 2019-2023 she", "entry 2023-01-15-0042 was", "won by 100-98-97 at", "on 12.03.1985 the", "at 2024/11/05 a"]
    gone = ["call 212-555-0101 now", "call (212) 555-0101 now", "call +1 212 555 0101 now"]  # made-up numbers
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    mine = spark.createDataFrame([(-k - 1, f"ka lo {t} mi ru") for k, t in enumerate(kept + gone)], docs.schema)
    found = by_id(personal_data.mask_personal_data(docs.unionByName(mine)).where("doc_id < 0"))
    texts = [found[-k - 1]["text"] for k in range(len(found))]
    assert texts[: len(kept)] == [f"ka lo {t} mi ru" for t in kept]
    assert texts[len(kept) :] == ["ka lo call <phone> now mi ru"] * len(gone)


def test_article_blocks_of_unseen_pages():
    rng = np.random.default_rng(6)
    pages = [html_text.compose_page(np.array(WORDS), rng) for _ in range(500)]
    p = html_text.fit(pages[100:], rng)
    right = np.concatenate([a == b for a, (_, b) in zip(html_text.label(p, [b for b, _ in pages[:100]]), pages)])
    assert right.mean() > 0.95
    assert html_text.read_blocks('<p>a &amp;<br>b<p><b>c</p><script>"</p>"</script>d') == [(("p",), "a & b"), (("p",), "c"), ((), "d")]


def test_articles_in_unknown_markup(spark, data_root):
    """The pages are made up, with class names that the training never shows."""
    line = "The council met on Tuesday to discuss the new bridge over the river, which will cost more than expected"
    parts = [f"{line} {k}." for k in range(4)]
    body = "<h1>Bridge</h1>" + "".join(f"<p>{x}</p>" for x in parts[:2]) + "<button>Share this</button>" + "".join(f"<p>{x}</p>" for x in parts[2:])
    around = "<html><head><title>T</title></head><body><nav><a>Home</a> <a>News</a></nav>{}<footer>All rights reserved</footer></body></html>"
    inside = ['<div class="td-xq-text">{}</div>', "<table><tr><td>{}</td></tr></table>", "{}", '<div id="wrap"><div class="col-8">{}</div></div>']
    html = [around.format(x.format(body)) for x in inside] + [None, "", "<nav>Home"]
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").select("page_id", "url", "html")
    mine = spark.createDataFrame([(-k - 1, None, h) for k, h in enumerate(html)], pages.schema)
    found = {r["page_id"]: r for r in html_text.extract_main_text(pages.unionByName(mine)).where("page_id < 0").collect()}
    wanted = ["\n\n".join(["Bridge", *parts])] * len(inside) + [""] * 3
    assert [found[-k - 1]["text"] for k in range(len(html))] == wanted
    assert [found[-k - 1]["n_chars"] for k in range(len(html))] == list(map(len, wanted))
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_a_page_with_very_many_blocks_needs_little_memory():
    rng = np.random.default_rng(6)
    p = html_text.fit([html_text.compose_page(np.array(WORDS), rng) for _ in range(60)], rng)
    pages = [[(("p",), "ka lo")] * n for n in (50_000, *range(1, 128))]
    tracemalloc.start()
    found = html_text.label(p, pages)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert list(map(len, found)) == list(map(len, pages)) and peak < 500 * 2**20


def test_language_of_held_out_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    odd = docs.limit(2).withColumn("text", F.lit("12 !")).withColumn("doc_id", F.lit(None).cast("long"))
    found = identify_languages(docs.unionByName(odd))
    assert {r["lang_pred"] for r in found.where("doc_id is null").collect()} == {UNDETERMINED}
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_toxic_documents_go_and_clean_ones_stay(spark):
    rng = random.Random(3)
    own = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(60))
    rows = [(i, own() + " vilesmear" * (i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    found = by_id(classify_toxicity(docs, labels, ["toxic"]))
    assert all(found[i]["toxic"] == (i % 5 == 0) for i, _ in rows) and not found[999]["toxic"]
    assert drop_toxic(docs, labels.limit(0), ["toxic"]).count() == 401


def test_texts_with_a_common_word_are_no_copies(spark):
    rng = random.Random(3)
    common = min((f"w{k}" for k in range(10**5)), key=xxhash.xxh64_intdigest)  # the likeliest to be taken for the text
    rows = [(i, f"{common} {sentence(rng, 40)}" + " vilesmear" * (i % 5 == 0)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    found = by_id(classify_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels, ["toxic"]))
    assert all(found[i]["toxic"] == (i % 5 == 0) for i, _ in rows)


def test_quality_statistics_and_verdict(docs, texts):
    text = "a# b\na# b\n\n" + "c d e f g h i j " * 2
    assert tuple(text_statistics([text]).iloc[0][:5]) == (20, 22, 2, 1, 16)
    found = by_id(judge_quality(docs, docs.select("doc_id", F.lit(1).alias("quality")).limit(0)))
    assert not found[0]["kept"] and found[10]["kept"] and len(found) == len(texts)


def test_most_held_out_junk_is_rejected(spark):
    """The junk is made up: symbols between ordinary words."""
    rng = random.Random(5)
    junk = lambda: " ".join(w + rng.choice(["", " %%%", " ***", " |"]) for w in sentence(rng, 60).split())
    rows = [(i, junk() if i % 12 < 2 else sentence(rng, rng.randrange(30, 90))) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 12 >= 2)) for i in range(0, 600, 2)], "doc_id long, quality int")
    found = by_id(judge_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels))
    kept = {bad: np.mean([found[i]["kept"] for i in range(1, 600, 2) if (i % 12 < 2) == bad]) for bad in (True, False)}
    assert kept[True] < 0.1 and kept[False] > 0.95


def test_empty_tables(docs, spark):
    none = docs.limit(0).withColumn("lang", F.lit("en"))
    for result in (encode_documents(none, queries.vocabulary()), remove_repeated_passages(none), simhash.group_near_duplicates(none), identify_languages(none), personal_data.find_personal_data(none)):
        assert result.count() == 0
