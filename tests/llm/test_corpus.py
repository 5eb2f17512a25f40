"""Corpus operators on small tables that the tests build, with odd rows; all texts are made up."""

import random
import re
import textwrap
import time
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linkrec.llm import (
    decontaminate, exact_dedup, licenses, main_text, mixing, near_dedup, pseudonyms, revisits, token_counts, toxicity,
)

DOCS = "doc_id long, text string, source string, kept string, items string"


def documents(spark, rows):
    """Documents with further columns whose names clash with results."""
    return spark.createDataFrame([(i, t, "s", "x", "y") for i, t in rows], DOCS)


def prose(rng, n):
    return [rng.choice("abcdefghij") + rng.choice("klmnopq") + rng.choice("rstuvw") for _ in range(n)]


ODD = [(1, None), (2, ""), (3, " \t"), (None, "one two"), (5, "one two"), (5, "one two"), (6, "One\n two"), (7, "x" * 5000)]


def test_exact_copies(spark):
    docs = documents(spark, ODD + [(9, "one \t two")])
    got = sorted(((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_copies(docs).collect()))
    assert got == [(0, 5, 4, False), (1, 1, 2, True), (2, 1, 2, False), (3, 3, 1, True), (5, 5, 4, True),
                   (5, 5, 4, True), (6, 6, 1, True), (7, 7, 1, True), (9, 5, 4, False)]
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 5, 6, 7]
    assert exact_dedup.find_copies(docs.limit(0)).count() == 0


def word_sets(texts, size):
    out = {}
    for i, t in texts:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", (t or "").lower()) if x]
        out[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    return out


def test_near_duplicates_agree_with_all_pairs(spark):
    rng = random.Random(3)
    rows, texts = [], [prose(rng, 120) for _ in range(6)]
    for base in texts:
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = "new"
            rows.append((len(rows) + 10, " ".join(copy)))
    rows += [(1, None), (2, ""), (3, "a b"), (4, "A  b"), (5, "a c")]
    sets, parent = word_sets(rows, 5), {i: i for i, _ in rows}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    docs = documents(spark, rows)
    got = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in got} == {i: (top(i), len(sets[i])) for i in sets}
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in sets if top(i) == i}
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0
    assert near_dedup.near_duplicates(documents(spark, ODD)).count() == len(ODD)


def test_contamination_agrees_with_every_window(spark):
    rng = random.Random(5)
    item = prose(rng, 40)
    items = [(1, " ".join(item)), (2, "rare short words"), (3, None), (4, ""), (1, " ".join(item))]
    filler = lambda n: prose(rng, n)
    rows = [(1, filler(30) + item[5:25] + filler(9)), (2, filler(30) + item[5:17] + filler(30)), (3, item + item),
            (4, ["Rare", "SHORT", "words!"]), (5, filler(200) + item[:13]), (6, [])]
    rows = [(i, " ".join(w)) for i, w in rows] + [(7, None)]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = defaultdict(set)
    for i, t in items:
        w = words(t)
        for k in range(max(0, len(w) - 13) + 1 if w else 0):
            windows[tuple(w[k:k + 13])].add(str(i))
    expected = {}
    for i, t in rows:
        w, hit, found = words(t), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        expected[i] = (len(w), len(hit), sorted(found), 0 < len(hit) and 20 * len(hit) >= len(w))
    docs, bench = documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_contamination(docs, bench).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got} == expected
    clean = decontaminate.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {i for i in expected if not expected[i][3]}
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == len(rows)
    assert decontaminate.find_contamination(docs.limit(0), bench).count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):  # made-up insults: a stem with endings, some of them only in held-out texts
        w, toxic = prose(rng, 40), i % 5 == 0
        for _ in range(3 * toxic):
            w[rng.randrange(40)] = "zorgl" + rng.choice(["o", "um", "ix"] if i % 3 else ["eth", "a"])
        rows.append((i, " ".join(w), int(toxic)))
    docs = documents(spark, [r[:2] for r in rows])
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.score("text", model).alias("s")).collect()}
    assert all((scores[i] >= 0.7) == bool(y) for i, _, y in rows if i % 3 == 0)
    odd = documents(spark, ODD)
    assert toxicity.drop_toxic(odd, model).count() == len(ODD)
    assert toxicity.train(docs, labels.limit(0)).stems == ()


def test_shares_stay_within_one_block_of_the_target_weights():
    many = {str(i): 1 + i % 7 for i in range(1500)}
    cases = [({"a": 1}, 50), ({"a": 5, "b": 3, "c": 0.2}, 3000), ({"a": 9.5} | {str(i): 1 for i in range(19)}, 120_000), (many, 20_000)]
    for weights, n_slots in cases:
        total = sum(weights.values())
        blocks = {s: int(n_slots * w / total) + 1 for s, w in weights.items()}
        dealt = mixing.deal_slots(blocks, weights)
        assert sorted(t for places in dealt.values() for _, t in places) == list(range(sum(blocks.values())))
        for s, places in dealt.items():
            share = weights[s] / total
            slots = [t for phase, t in places if phase == 0]
            # Before and after each of its slots, where the distance from the share is largest.
            assert all(abs(k - t * share) < 1 + 1e-6 and abs(k + 1 - (t + 1) * share) < 1 + 1e-6 for k, t in enumerate(slots))


def test_mixture_keeps_every_row(spark):
    rows = [(i, "abc"[min(i % 4, 2)] if i % 50 else None, i % 97 * 10) for i in range(2000)] + [(None, "a", None), (1, "b", 10)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n_bytes long").withColumns(
        {c: F.lit("old") for c in ("slot", "p", "_mix_src", "_slots")})
    got = mixing.mix_sources(docs, {"a": 1, "b": 2, "c": 1, "": 1}, block_bytes=1000).toPandas()
    assert len(got) == len(rows)
    assert (got.groupby("slot")["source"].nunique(dropna=False) == 1).all()
    first = got[got.phase == 0]
    b = first[first.source == "b"]["n_bytes"].sum() / first["n_bytes"].sum()
    assert abs(b - 0.4) * first["n_bytes"].sum() < 3000
    assert set(got.columns) == {*docs.columns, "phase", "slot", "place"} and (got["p"] == "old").all()
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {"a": 1})
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_pseudonyms_keep_formats_and_can_be_reversed(spark):
    text = ("card 4111 1111 1111 1111, not 4111111111111112; on 2020-02-29 or 31.12.1999, not 2021-02-30; "
            "DE89 3704 0044 0532 0130 00 from 192.168.0.1 by +1 (366) 555-9807 ann.b7@mail.example.com 078-05-1120")
    key = b"k" * 16
    new, n = pseudonyms.replacer(key)(text)
    assert n == 8 and "4111111111111112" in new and "2021-02-30" in new
    card = re.search(r"card ([\d ]+),", new)[1].replace(" ", "")
    assert pseudonyms.luhn_digit(card[:-1]) == int(card[-1]) and date.fromisoformat(re.search(r"on (\S+)", new)[1])
    assert pseudonyms.replacer(key, back=True)(new)[0] == text
    assert sorted(pseudonyms.permute(i, 37, key, "x") for i in range(37)) == list(range(37))
    docs = documents(spark, [*ODD, (20, text), (21, text)])
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymised_documents(docs, "secret").collect()}
    assert got[20] == got[21] != text and got[1] is None and got[2] == "" and got[7] == "x" * 5000


def test_pseudonyms_leave_no_number_in_clear():
    """Cards, accounts and phone numbers are made up or published for tests."""
    hide, show = pseudonyms.replacer(b"k" * 16), pseudonyms.replacer(b"k" * 16, back=True)
    card, iban = "4111 1111 1111 1111", "DE89 3704 0044 0532 0130 00"
    for before, after in [("", " 12/26"), ("", " 123"), ("12 ", ""), ("2026 ", " 12 26 123"), ("", " 2026-02-01")]:
        new, n = hide(before + card + after)
        assert n >= 1 and card not in new and show(new)[0] == before + card + after
    assert hide(card + " 12/26")[0] == hide(card)[0] + " 12/26"
    assert hide(iban + " BIC COBADEFF")[0] == hide(iban)[0] + " BIC COBADEFF"
    phones = ["+1 (017) 555-7713", "117-555-7713", "366-055-7713", "(366) 555-7713"]
    new = [hide(p)[0] for p in phones]
    assert all(a != b and show(b)[0] == a for a, b in zip(phones, new)) and new[0].startswith("+1 (")
    counts = " ".join(map(str, range(10, 99)))
    assert hide(counts)[1] <= 2


def test_long_texts_take_time_in_proportion():
    """The texts are made up."""
    started = time.perf_counter()
    run = "x" * 1_000_000
    new, n = pseudonyms.replacer(b"k" * 16)(f"{run} ann@mail.example.com {run}")
    assert n == 1 and new.startswith(run)
    for page in ("<div>" * 100_000 + "</p>" * 100_000, "<b>" * 50_000 + "<p>x" * 50_000, "<a" * 100_000):
        main_text.extract(page)
    assert time.perf_counter() - started < 20


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_parts_have_as_many_tokens_as_the_whole(name):
    from pathlib import Path
    import os

    path = Path(os.environ["TOKENIZER_DIR"], name)
    encode, drop = token_counts._encoder(path.suffix, path.read_bytes())
    for text in ["", "a", "Hello  wide   world <s> and\n\nmore été " * 50, "x" * 3000, "no. break, 1 2 3 " * 40]:
        parts = token_counts.split_text(text, 100, drop)
        assert sum(encode(parts)) == encode([text])[0]


def test_main_text():
    page = ("<html><head><title>t</title></head><body><header>Site</header><nav><a href=/>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><main><h1>Big &amp; small</h1><p>First <b>bold\n text</b>"
            "<p>Second &eacute;t&eacute; paragraph<br>goes on for a while.</main><aside>More</aside>"
            "<section id=comments><p>Nice article, a long comment by a reader of this site.</p></section>"
            "<script>var x = '</p>';</script><footer>(c)</footer>")
    assert main_text.extract(page) == "Big & small\nFirst bold text\nSecond été paragraph goes on for a while."
    assert [main_text.extract(x) for x in (None, "", "<", "<p", "plain")] == ["", "", "<", "<p", "plain"]


def test_main_text_of_articles_in_parts():
    """The pages are made up."""
    p = lambda k, n=10: "".join(f"<p>Part {k} paragraph {i} goes on with quite a few more plain words.</p>" for i in range(n))
    lines = lambda k, n=10: [f"Part {k} paragraph {i} goes on with quite a few more plain words." for i in range(n)]
    menu = "<div>" + "".join(f"<a href=/{i}>Other page {i}</a> " for i in range(20)) + "</div>"
    both = lines(1) + lines(2, 8)
    for page in (f"<article><section>{p(1)}</section><section>{p(2, 8)}</section></article>",
                 f"<div><div><section>{p(1)}</section></div><div><section>{p(2, 8)}</section></div></div>",
                 f"<article><ul>{p(1).replace('p>', 'li>')}</ul>{p(2, 8)}</article>"):
        assert main_text.extract(f"<body>{menu}{page}{menu}<div>(c) Site</div></body>").split("\n") == both
    for start, end in (("<div class='content-sidebar-wrap'>", "</div>"), ("<div class=has-sidebar>", "</div>"),
                       ("<div class=widget><main>", "</main></div>"), ("<form id=f>", "</form>"), ("<div class=sidebar>", "</div>")):
        page = f"{menu}{start}<article class='post category-social'>{p(1)}</article>{end}<div class=site-footer>{p(3, 2)}</div>"
        assert main_text.extract(page).split("\n") == lines(1)
    comments = f"<section id=comments><article>{p(4, 30)}</article></section>"
    assert main_text.extract(f"<article>{p(1)}</article>{comments}").split("\n") == lines(1)


def test_articles_keep_their_links():
    """The pages are made up."""
    menu = "<nav><a href=/>Home</a></nav><div class=menu><a href=/x>More pages</a></div>"
    links = "".join(f"<li><a href=/{i}>Linked words {i}</a></li>" for i in range(9))
    text = "".join(f"<p>Paragraph {i} goes on with quite a few more plain words.</p>" for i in range(9))
    assert main_text.extract(f"{menu}<div><article><p><a href=/q>One linked paragraph</a></p></article></div>") == "One linked paragraph"
    page = f"{menu}<main><article>{menu}<section>{text}</section><ul>{links}</ul></article><div><a href=/1>Read next</a></div></main>{menu}"
    assert main_text.extract(page).split("\n") == [
        *(f"Paragraph {i} goes on with quite a few more plain words." for i in range(9)), *(f"Linked words {i}" for i in range(9))]


def test_revisits_equal_an_as_of_search(spark):
    draw = random.Random(8)
    urls = ["http://a.example/x?b=2&a=1", "https://www.a.example/x/?a=1&b=2#top", "https://a.example/y", "https://b.example"]
    page = lambda u: urls[0] if u == urls[1] else u
    rows = [(i, draw.choice(urls), draw.randrange(40) * 300, draw.choice(["response", "revisit"]), draw.choice(['"1"', 'W/"1"', '"2"']))
            for i in range(400)]
    want = {}
    for i, u, t, kind, tag in rows:
        if kind == "revisit":
            past = max(((x[2], x[0], x[4]) for x in rows if x[3] == "response" and page(x[1]) == page(u) and x[2] < t), default=None)
            same = past and past[2].removeprefix("W/") == tag.removeprefix("W/")
            want[i] = (past[1], "resolved") if same else (None, "changed" if past else "no response")
    frame = spark.createDataFrame([(i, u, t, k, {"etag": e}, None) for i, u, t, k, e in rows],
                                  "record_id long, url string, t long, kind string, headers map<string,string>, payload_digest string")
    records = frame.withColumn("captured_at", F.timestamp_seconds("t"))
    assert {r.record_id: (r.response_id, r.outcome) for r in revisits.resolve_revisits(records).collect()} == want
    assert revisits.resolve_revisits(records.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    """All texts are made up; "zorglo" stands for an insult."""
    rng = random.Random(12)
    clean = {i: " ".join(prose(rng, 60)) for i in range(300)}
    item = prose(rng, 40)
    toxic = {i: " ".join(prose(rng, 30) + ["zorglo", "zorgla"] + prose(rng, 30)) for i in range(400, 500)}
    bad = {600: clean[0], 601: clean[1] + " end", 602: " ".join(prose(rng, 20) + item)}
    odd = {700: None, 701: "", 702: "word"}
    rows = [(i, t, "en", "ab"[i % 2]) for i, t in (clean | toxic | bad | odd).items()]
    labels = [(i, int(i in toxic)) for i in (clean | toxic)]
    for name, table in {"documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"),
                        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
                        "benchmark": spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")}.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
        table.limit(0).write.parquet(f"{tmp_path}/empty/{name}.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == ["doc_id", "text", "lang", "source", "phase", "slot", "place"]
    assert sorted(r.doc_id for r in got.collect()) == [*clean, 700, 702]
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0


def test_licenses(spark):
    docs = documents(spark, [*ODD, (20, "Intro line\nReleased under the MIT license\nend"), (21, "Licensed under CC BY-NC 4.0."),
                             (22, "the license of a bird is released")])
    got = {(r.doc_id, r.line, r.license) for r in licenses.scan_licenses(docs).collect()}
    assert got == {(20, 2, "MIT"), (21, 0, "CC-BY-NC-4.0"), (21, 1, "CC-BY-NC-4.0")}


def test_license_texts_in_full_and_wrapped(spark):
    texts = {k: v[-1] for k, v in licenses.all_templates().items() if not k.startswith(("CC-", "AGPL", "BSD"))}
    bsd = [t for t in licenses.all_templates()["BSD-2-Clause"] if "THIS SOFTWARE" in t][0]
    wrap = lambda t: "\n\n".join(textwrap.fill(p, 80) for p in t.split("\n\n"))
    names = [*texts, "BSD-2-Clause"]
    rows = [(i, wrap(t)) for i, t in enumerate([*texts.values(), bsd])]
    filler = " ".join(prose(random.Random(1), 3000))
    inside = [(100 + i, f"{filler}\n\n{t}\n\n{filler}") for i, t in rows]
    commented = "/*\n * " + wrap(texts["ISC"]).replace("\n", "\n * ") + "\n */\n" + filler
    got = defaultdict(dict)
    for r in licenses.scan_licenses(documents(spark, [*rows, *inside, (200, commented)])).collect():
        got[r.doc_id][r.line] = r.license
    assert {names[i]: got[i].get(0) for i, _ in rows} == {n: n for n in names}
    found = {names[i]: set(got[100 + i].values()) for i, _ in rows}
    assert all(n in found[n] for n in texts) and found["BSD-2-Clause"]
    assert "ISC" in got[200].values()


def test_revisits(spark):
    rows = [(1, "http://www.Site.example/a/", "2020-01-01 10:00:00", "response", {"etag": "1", "date": "d1", "content-type": "t"}),
            (2, "https://site.example/a#x", "2020-01-01 12:00:00", "revisit", {"etag": "1", "date": "d2"}),
            (3, "https://site.example/a", "2020-03-01 00:00:00", "revisit", {"etag": "1"}),
            (4, "https://site.example/a", "2020-03-02 00:00:00", "revisit", {"etag": "2"}),
            (5, "https://site.example/a", "2019-01-01 00:00:00", "revisit", {"etag": "1"}),
            (6, None, None, "revisit", None)]
    records = spark.createDataFrame(
        [(*r, None, "extra") for r in rows],
        "record_id long, url string, captured_at string, kind string, headers map<string,string>, "
        "payload_digest string, day string").withColumn("captured_at", F.to_timestamp("captured_at"))
    got = {r.record_id: (r.response_id, r.outcome) for r in revisits.resolve_revisits(records).collect()}
    assert got == {2: (1, "resolved"), 3: (1, "resolved"), 4: (None, "changed"), 5: (None, "no response"),
                   6: (None, "no response")}
    merged = revisits.resolve_revisits(records).where("record_id = 2").first().headers
    assert merged == {"etag": "1", "date": "d2", "content-type": "t"}


def test_label_model_trusts_agreeing_voters():
    labels = np.array([1] * 20 + [0] * 80)
    votes = (labels[:, None] == 1) & np.ones((1, 3), bool)
    labels[0] = 0  # a wrong label that three voters contradict
    assert toxicity.label_posteriors(votes, labels)[0] > 0.5
