"""Text operators on small rows made up here, odd ones included."""

import math
import random
import time
from collections import Counter

import pytest

from propspark.llm import chat_log, decontamination, disclosure, html_blocks, jaccard_join, language_id, line_dedup, quality_rules, source_mixing, url_model

SCHEMA = "doc_id bigint, text string, lang string, source string, words string, node string"
WORDS = "ka lo mi ne pu ra se ti vo wy xa zu bek dol fim gap hud jin".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(WORDS, k=2)) for _ in range(n))


def odd_rows():
    text = prose(1, 80)
    return [
        (1, text, "en", "a", "x", None),
        (1, text, "en", "a", "x", None),
        (2, None, None, None, None, None),
        (3, "", "en", "a", "", ""),
        (None, prose(2, 60), "en", None, None, "y"),
        (4, "\n \n", "de", "b", "x", "x"),
        (5, prose(3, 30_000), "de", "b", "x", "x"),
    ]


@pytest.fixture(params=["odd", "empty"])
def docs(request, spark):
    return spark.createDataFrame(odd_rows() if request.param == "odd" else [], SCHEMA)


def test_document_stages_keep_columns_and_take_odd_rows(spark, docs):
    benchmark = spark.createDataFrame([(1, prose(9, 40)), (2, None), (3, "ka"), (1, prose(9, 40))], "item_id bigint, text string")
    n = docs.count()
    assert line_dedup.drop_repeated_lines(docs).count() == n
    assert quality_rules.judge(docs).count() == n
    assert quality_rules.keep_ordinary(docs).columns == docs.columns
    assert jaccard_join.link_documents(docs).count() == n
    assert decontamination.drop_contaminated(docs, benchmark).count() == n
    assert disclosure.personal_spans(docs).count() == n
    assert disclosure.sanitise(docs).columns == docs.columns
    assert language_id.predict(docs, docs).count() == n
    mixed = source_mixing.mix(docs).select("row.text", "copies").collect()
    assert len(mixed) == n and all(r["copies"] == 0 for r in mixed if not (r["text"] or "").strip())


def test_later_copies_of_long_runs_go(spark):
    run = [prose(10 + i, 20) for i in range(4)]
    short = prose(20, 8)
    rows = [(1, "\n".join([short, *run, prose(30, 9)])), (2, "\n".join([short, prose(31, 9), "", *run])), (3, "\n".join(run[1:3])), (4, "\n".join(run))]
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[1]["text"] == rows[0][1]
    assert got[2]["text"] == "\n".join([short, prose(31, 9), ""])
    assert got[3]["text"] == rows[2][1]  # 40 words: below the threshold
    assert got[4]["text"] == "" and got[4]["n_lines_removed"] == 4


def test_junk_is_an_outlier_and_clean_text_is_not(spark):
    rows = [(i, prose(i, 60 + i % 50), "en", "s") for i in range(300)] + [(1000, " | ".join(prose(7, 60).split()), "en", "s"), (1001, prose(8, 60).upper(), "en", "s")]
    kept = {r["doc"]: r["kept"] for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()}
    assert not kept[1000] and not kept[1001]
    assert all(kept[i] for i in range(300))


def classes_by_all_pairs(texts, shingle, percent):
    """The smallest position reachable over similar pairs, by comparing all of them."""
    sets = []
    for text in texts:
        w = text.split()
        sets.append({tuple(w[i : i + shingle]) for i in range(len(w) - shingle + 1)} or {tuple(w)})
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= percent * len(a | b)]
    found, before = list(range(len(sets))), None
    while found != before:
        before = list(found)
        for i, j in links:
            found[i] = found[j] = min(found[i], found[j])
    return found


def test_jaccard_classes_match_all_pairs(spark):
    rng, texts = random.Random(4), []
    for i in range(40):
        base = prose(i, rng.choice([4, 12, 60, 200])).split()
        for _ in range(rng.randint(1, 4)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = "new" + str(rng.randrange(99))
            texts.append(" ".join(copy))
    got = jaccard_join.link_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert [r["component"] for r in sorted(got, key=lambda r: r["doc"])] == classes_by_all_pairs(texts, 5, 80)


def test_large_group_of_near_copies_keeps_every_link(spark):
    # Copies with few to many changed, dropped or added words, and texts that share one long passage: most pairs lie around the threshold.
    rng, texts = random.Random(6), []
    base, passage = prose(70, 150).split(), prose(71, 90).split()
    for i in range(260):
        copy = list(base)
        for _ in range(rng.choice([0, 1, 2, 3, 4, 5, 6, 9])):
            at = rng.randrange(len(copy))
            copy[at : at + 1] = rng.choice([[], ["new" + str(rng.randrange(5))], [copy[at], "more"]])
        texts.append(" ".join(copy))
    for i in range(80):
        own = prose(100 + i % 60, rng.choice([8, 15, 30, 60])).split()
        texts.append(" ".join([*own, *passage]))
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    for shingle, similarity in ((5, 0.8), (3, 0.9)):
        want = classes_by_all_pairs(texts, shingle, round(100 * similarity))
        got = jaccard_join.link_documents(docs, shingle=shingle, similarity=similarity).collect()
        assert [r["component"] for r in sorted(got, key=lambda r: r["doc"])] == want
        assert 10 < len(set(want)) < 330


def test_unclosed_tags_are_read_in_linear_time():
    began = time.monotonic()
    for piece in ("<a ", '<a "', "<!", "</a "):
        html_blocks.blocks("<p>kept</p>" + piece * 300_000)
    assert time.monotonic() - began < 20
    assert [text for _, text in html_blocks.blocks("<p>kept</p><a <b>bold</b>")] == ["kept", "<a bold"]


def test_reordered_passages_are_found(spark):
    item = prose(50, 40).split()
    moved = " ".join([*prose(51, 30).split(), *item[20:], *prose(52, 9).split(), *item[:20]])
    docs = spark.createDataFrame([(1, moved), (2, prose(53, 90)), (3, " ".join(item[:12]))], "doc_id bigint, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string")).collect()
    assert [(r["doc"], r["item"], r["coverage"]) for r in found] == [(1, 7, 1.0)]


def test_no_break_spaces_do_not_change_the_size_of_an_item(spark):
    words = prose(54, 12).split()
    joined, alone = "\u00a0x ".join(words), " ".join([*words[:6], "\u00a0", *words[6:]])
    docs = spark.createDataFrame([(1, " ".join(joined.split(" ")[:6])), (2, alone)], "doc_id bigint, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(7, joined), (8, alone)], "item_id bigint, text string")).collect()
    assert sorted((r["doc"], r["item"], r["coverage"]) for r in found) == [(1, 7, 0.5), (2, 8, 1.0)]


def test_mix_reaches_targets_and_repeats(spark):
    rows = [(i, prose(i, 20), "big" if i % 10 else "small") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    first = {r[0]: r[1:] for r in source_mixing.mix(docs).select("row.doc_id", "row.source", "size", "target", "copies").collect()}
    again = {r[0]: r[1:] for r in source_mixing.mix(docs.repartition(7)).select("row.doc_id", "row.source", "size", "target", "copies").collect()}
    assert first == again
    for source, target in (("big", 40_000 - 12_000), ("small", 12_000)):
        taken = sum(s * c for name, s, t, c in first.values() if name == source)
        assert abs(taken - target) <= 20


# The events and control strings below are made up for the test.
def test_chat_events_fold_and_read_back(spark):
    events = [
        (1, 1, 1, "delta", "user", "a<|im_end|>"), (1, 1, 2, "delta", None, "\\b"),
        (1, 2, 1, "delta", "assistant", "first"), (1, 2, 3, "delta", None, "second"), (1, 2, 2, "regenerate", None, None),
        (1, 3, 1, "delta", "user", "old"), (1, 3, 2, "edit", None, "new\nline"), (1, 4, 1, "delta", "user", "x"), (1, 4, 2, "delete", None, None),
        (2, 1, 1, "delta", None, None),
    ]
    df = spark.createDataFrame(events, "conv_id bigint, message int, seq int, kind string, role string, text string")
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in chat_log.format_chats(df).collect()}
    assert got[1] == [("user", "a<|im_end|>\\b", False), ("assistant", "second", True), ("user", "new\nline", False)]
    assert got[2] == [("", "", False)]


# Addresses and numbers are made up; the card number only passes the checksum.
def test_entities_and_redaction():
    text = "é mail a.b@c.example.org, 10.0.0.256 10.0.0.1 card 4111 1111 1111 1111 +1 (555) 010-9999 x@y"
    found = [(disclosure.KINDS[k], text[a:b]) for a, k, b in disclosure.entities(text)]
    assert found == [("email", "a.b@c.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert disclosure.redacted("ab cd ef", [("email", 0, 2), ("term", 3, 5)]) == "[EMAIL]  ef"


def term_words(spark, texts):
    """The words marked as disclosing, by text."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return {r["doc"]: [texts[r["doc"]][s["start"] : s["end"]] for s in r["spans"] if s["kind"] == "term"] for r in disclosure.personal_spans(docs).collect()}


# The number and the name are made up.
def test_word_seen_with_one_number_only_is_marked(spark):
    plain = [prose(i, 40) for i in range(600)]
    texts = [*plain, *(f"{prose(700 + i, 20)} kalo zorblatt +1 555 010 9999 kalo {prose(800 + i, 20)}" for i in range(2)), f"kalo {prose(900, 9)}"]
    got = term_words(spark, texts)
    assert got[600] == got[601] == ["zorblatt"]
    assert not any(got[i] for i in (*range(600), 602))


# The number and the name are made up.
def test_copies_do_not_hide_a_disclosing_word(spark):
    telling = [f"{prose(700 + i, 20)} kalo zorblatt +1 555 010 9999 kalo {prose(800 + i, 20)}" for i in range(2)]
    got = term_words(spark, [*(prose(i, 40) for i in range(600)), f"kalo {prose(900, 9)}", *telling * 40])
    assert all(got[i] == ["zorblatt"] for i in range(601, 681))
    assert not any(got[i] for i in range(601))


# The number, the names and the codes are made up.
def test_codes_near_an_entity_are_marked_without_punctuation(spark):
    around = ["(EMP-4471), +1 555 010 9999 „anna_72“ kalo", "emp-4471: +1 555 010 9999 anna_72! kalo"]
    texts = [*(prose(i, 40) for i in range(600)), *(f"{prose(700 + i, 20)} kalo {a} {prose(800 + i, 20)}" for i, a in enumerate(around)), f"kalo {prose(900, 9)}"]
    got = term_words(spark, texts)
    assert got[600] == ["EMP-4471", "anna_72"] and got[601] == ["emp-4471", "anna_72"]
    assert not any(got[i] for i in (*range(600), 602))


def test_url_rules_and_model(spark):
    rows = [(i, f"https://good{i % 7}.example.org/fr/{i}") for i in range(200)] + [(200 + i, f"https://spam{i % 7}.example.net/x/{i}") for i in range(200)]
    rows += [(900, "http://good3.example.org/de/5"), (901, "http://spam3.example.com/x/77"), (902, None), (903, "no scheme"), (904, "HTTP://A.Example.NET/en/1?q")]
    judged = url_model.judge(spark.createDataFrame(rows, "page_id bigint, url string"), ["example.net/en/", "org/fr/"], ["net/"])
    got = {r["page_id"]: r for r in judged.collect()}
    assert got[904]["host"] == "a.example.net" and got[904]["path"] == "/en/1" and got[904]["rule"] == "example.net/en/"
    assert got[900]["verdict"] == "allow" and got[901]["verdict"] == "block"
    assert got[902]["host"] == got[903]["path"] == "" and got[902]["verdict"] == "allow"


def test_url_scores_equal_exact_counts(spark):
    rng = random.Random(6)
    name = lambda letters: "".join(rng.choices(letters, k=30))
    letters = "abcdefghijklmnopqrstuvwxyz0123456789"
    taught = [(f"http://{name(letters)}.org/{name(letters)}", i % 2) for i in range(6000)]
    asked = [f"http://{name(letters)}.com/{name(letters)}" for _ in range(40)]
    counts = [Counter(), Counter()]
    for url, part in taught:
        for i in range(len(url)):
            for order in range(5):
                before = url[max(0, i - order) : i].rjust(order)
                counts[part].update([(before, url[i]), before])
    rows = [*taught, *((url, url_model.SCORED) for url in asked)]
    got = {r["url_score"] for r in url_model.scores(spark.createDataFrame(rows, "url string, part int")).collect()}
    for url in asked:
        total = 0.0
        for i in range(len(url)):
            p = [1 / 256, 1 / 256]
            for order in range(5):
                before = url[max(0, i - order) : i].rjust(order)
                p = [(c[before, url[i]] + 2 * q) / (c[before] + 2) for c, q in zip(counts, p)]
            total += math.log(p[1] / p[0])
        assert min(abs(total / len(url) - s) for s in got) < 1e-8


def test_articles_are_found_in_other_markup(spark):
    def page(i: int, main: str) -> str:
        return (
            f"<html><head><title>t{i}</title><script>var a='</p>';</script></head><body><nav><a href='/'>{prose(i, 3)}</a></nav>"
            f"<{main}><h1>{prose(i + 1, 4)}</h1><p>{prose(i + 2, 30)} &amp; <b>bo</b>ld<br>x</p></{main.split()[0]}><div class='ad'>{prose(i + 3, 9)}</div><footer>&copy; me</footer></body></html>"
        )

    rows = [(i, page(i, "article")) for i in range(80)] + [(100, page(100, "main")), (101, None), (102, "")]
    got = {r["page_id"]: r["text"] for r in html_blocks.extract(spark.createDataFrame(rows, "page_id bigint, html string")).collect()}
    for i in (*range(80), 100):
        assert got[i] == f"{prose(i + 1, 4)} {prose(i + 2, 30)} & bold x"
    assert got[101] == got[102] == ""


def test_language_of_held_out_texts(spark):
    letters = {"aa": "abcde", "zz": "vwxyz"}
    write = lambda rng, lang: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30))
    rng = random.Random(1)
    rows = [(i, write(rng, lang), lang) for i in range(200) for lang in [("aa", "zz")[i % 2]]]
    docs = spark.createDataFrame([*rows, (900, "12 34", None), (901, None, "aa")], "doc_id bigint, text string, lang string")
    got = {r["doc"]: r["lang_pred"] for r in language_id.predict(docs, docs.where("doc_id < 100")).collect()}
    assert all(got[i] == lang for i, _, lang in rows)
    assert got[900] == got[901] == "und"


@pytest.mark.parametrize("seed", range(6))
def test_source_targets_equal_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    names = [*"abcdef"[: rng.randint(0, 6)], None]
    sizes = {name: rng.choice([0, 10, 20, 30, 1000]) for name in names} if seed else {"a": 10, None: 20}  # 0: both are full at the same level
    weight = {name: i % 3 + 1 for i, name in enumerate(sizes)}
    want, open_sources = {}, dict(sizes)
    while open_sources:
        left = sum(sizes.values()) - sum(want.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        full = [s for s in open_sources if share[s] > 3 * sizes[s]]
        want |= {s: 3 * sizes[s] for s in full} or share
        open_sources = {s: n for s, n in open_sources.items() if s not in want}
    got = source_mixing.targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")).collect()
    assert {r["source"]: pytest.approx(r["target"]) for r in got} == want
