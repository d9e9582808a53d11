"""Text operators against plain versions of themselves, on small rows made up
for these tests: odd white space, control strings, credentials and broken pages."""

import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from machwatch.llm import bpe, chat_format, html_text, language_id, packing, quality, secret_scan, simhash

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [None, "", " ", "\n\n", "a", "é  x", "word " * 5000, "<|endoftext|> 'll it's", "x" * 20_000, "日本語 text", "a", "a"]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", 1) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, spans string, fp int")


def random_texts(n, words, seed=3):
    rng = random.Random(seed)
    return [" ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def test_encoding_equals_the_library_and_decodes(spark):
    parts = ["'s", "'ll", "qz", " ", "  ", "\n", " ", "é", "12", "...", "<|endoftext|>", "日本", "　", "'", "😀"]
    texts = ODD_TEXTS + ["".join(random.Random(i).choices(parts, k=40)) for i in range(200)]
    library = Tokenizer.from_file(TOKENIZER)
    for r, text in zip(bpe.round_trip(documents(spark, texts), TOKENIZER).orderBy("doc_id").collect(), texts):
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert r["decoded"] == (text or "")


def test_cuts_are_certain(monkeypatch):
    """With fragments of a few characters every possible cut is taken."""
    monkeypatch.setattr(bpe, "FRAGMENT_CHARS", 5)
    codec, library = bpe.Codec(bpe.read_definition(TOKENIZER)), Tokenizer.from_file(TOKENIZER)
    for text in random_texts(100, ["the", "qzx", "l'été", "it's", "  ", "à", "3rd", "\n"]):
        assert codec.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_texts_of_every_length_are_cut():
    codec = bpe.Codec(bpe.read_definition(TOKENIZER))
    for text in ("two words", "a short text of a few words", "word " * 100, "word " * 5000):
        pieces = list(codec.fragments(text))
        assert len(pieces) > 1 and "".join(pieces) == text and max(map(len, pieces)) <= bpe.FRAGMENT_CHARS
    assert list(codec.fragments("word")) == ["word"] and list(codec.fragments("")) == [""]


def test_packing_places_every_token_once(spark):
    texts = ODD_TEXTS + random_texts(300, ["one", "two.", "three!", "four\n", "five"])
    out = packing.pack(documents(spark, texts).coalesce(1), TOKENIZER, length=256).toPandas()
    codec = bpe.Codec(bpe.read_definition(TOKENIZER))
    for doc_id, own in out.sort_values("start").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(i, "<u4") for i in own.ids])
        assert ids.tolist() == [*codec.encode(texts[doc_id]).tolist(), 1] and set(own.doc_tokens) == {len(ids)}
        assert (own.start == own.length.cumsum() - own.length).all()
    sizes = out.groupby("sequence_id").length.sum()
    for _, own in out.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all()
    padding = sum(0 if n & (n - 1) == 0 else 256 - n for n in sizes)
    assert sizes.max() <= 256 and padding < 0.05 * sizes.sum()
    assert packing.pack(documents(spark, ["x"]).limit(0), TOKENIZER).count() == 0


def test_packing_plan_is_the_cheapest():
    rng = np.random.default_rng(1)
    for _ in range(50):
        places = np.cumsum(rng.integers(1, 6, 12))
        penalties = rng.integers(0, 4, 12).astype(float)
        best = {0: 0.0}
        for place, penalty in zip(places.tolist(), penalties):
            best[place] = min(c + 10 - (place - p) for p, c in best.items() if place - p <= 10) + penalty
        assert packing.plan_cuts(places, penalties, 10)[1].tolist() == [best[p] for p in places.tolist()]


def test_simhash_groups_equal_brute_force(spark):
    texts = ODD_TEXTS + random_texts(300, ["ant", "bee", "cat", "Dog"])
    texts += [t.replace("ant", "ANT") for t in texts[20:60]] + [" ".join(["many"] * 400 + [str(i)]) for i in range(40)]
    rows = simhash.near_duplicates(documents(spark, texts), words=3, bits=2).orderBy("doc_id").collect()

    def plain(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > max(1, len(hashes)))

    prints = [plain(t) for t in texts]
    assert [r["fingerprint"] % 2**64 for r in rows] == prints
    group = list(range(len(prints)))
    for _ in prints:
        new = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
        if new == group:
            break
        group = new
    assert [r["component_id"] for r in rows] == group
    kept = simhash.drop_near_duplicates(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group)) and kept.columns == ["doc_id", "text", "spans", "fp"]


def test_simhash_repeated_and_missing_ids(spark):
    rows = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "d e f"), (None, "d e f")], "doc_id bigint, text string")
    assert simhash.near_duplicates(rows).count() == 4
    assert simhash.drop_near_duplicates(rows).count() == 2
    assert simhash.drop_near_duplicates(rows.limit(0)).count() == 0


def test_secret_spans_equal_a_plain_scan(spark):
    # Made-up credentials.
    parts = ["password = hunter22", "API_KEY:'abc'", "token=secret:abcdefgh", "AKIA" + "A1" * 8, "AKIAshort", "0123456789abcdef" * 2,
             "é ", " ", "Secret==", "ghp_" + "a1" * 18, "x", "-----BEGIN PRIVATE KEY-----\n", "-----END PRIVATE KEY-----"]
    texts = ODD_TEXTS + ["".join(random.Random(i).choices(parts, k=8)) for i in range(200)]
    for r in secret_scan.scan(documents(spark, texts).drop("spans")).collect():
        text = r["text"] or ""
        want = sorted((m.start(), i, m.end(), rule.kind) for i, rule in enumerate(secret_scan.RULES)
                      for m in re.finditer(rule.pattern, text, re.ASCII) if len(m[rule.group]) >= rule.least)
        assert [tuple(s) for s in r["spans"]] == want, text


def test_passwords_access_keys_and_hex_strings_by_their_definition(spark):
    """The first three kinds against patterns written out here."""
    # Made-up credentials.
    parts = ["password = hunter22", "API_KEY:'abc'", "apikey=abcdef", "token=secret:abcdefgh", "AKIA" + "A1" * 8, "AKIAshort",
             "0123456789abcdef" * 2, "é ", " ", "Secret==", "passwd\": \"x/y+z_-.=", "0123456789ABCDEF" * 2, "AKIA" * 5, "x"]
    kinds = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    texts = ODD_TEXTS + ["".join(random.Random(i).choices(parts, k=8)) for i in range(200)]
    for r in secret_scan.scan(documents(spark, texts).drop("spans")).collect():
        want = sorted((m.start(), i, m.end(), kind) for i, (kind, pattern, group, least) in enumerate(kinds)
                      for m in re.finditer(pattern, r["text"] or "", re.ASCII) if len(m[group]) >= least)
        assert [tuple(s) for s in r["spans"] if s["order"] < 3] == want, r["text"]


def test_trigram_queries():
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []
    assert secret_scan.trigram_query("AKIA[A-Z]+") == [frozenset({"aki", "kia"})]
    assert secret_scan.trigram_query("x?(?:one|four)[0-9]") == [frozenset({"fou", "our"}), frozenset({"one"})]


def test_redaction(spark):
    rows = secret_scan.scan(spark.createDataFrame([(1, "a token=0123456789abcdef01234567 b"), (2, None)], "doc_id bigint, text string"))
    out = {r[0]: r[1] for r in rows.select("doc_id", secret_scan.redact(F.col("text"), F.col("spans"))).collect()}
    assert out == {1: "a [assign] b", 2: None}


def test_redaction_leaves_nothing_of_a_private_key(spark):
    # Made-up keys: random letters in the form of a key file.
    lines = ["".join(random.Random(i).choices("ABCxyz0189+/", k=64)) for i in range(2000)] + ["Ab3+x9=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00AAFF\n\n"
    texts = {
        "\n".join(["a", begin, *lines, end, "b c"]): "a\n[private_key]\nb c",
        "\n".join(["a", begin, headers + lines[0], "Ab3+", end, "b"]): "a\n[private_key]\nb",
        "\\n".join(['{"k": "' + begin, *lines[:3], end + '"}']): '{"k": "[private_key]"}',
        "\n".join(["a", begin, *lines[:3], "Ab3+x"]): "a\n[private_key]",
        "\n".join(["a", begin, headers + lines[0], lines[1], "", "Then more text."]): "a\n[private_key]\n\nThen more text.",
        "\n".join(["a", begin, *lines, end, begin, *lines[:2], end]): "a\n[private_key]\n[private_key]",
        f"The line {begin} opens a key file.": "The line [private_key] opens a key file.",
    }
    rows = secret_scan.scan(documents(spark, list(texts)).drop("spans"))
    out = rows.select("text", secret_scan.redact(F.col("text"), F.col("spans"))).collect()
    assert {r[0]: r[1] for r in out} == texts


def test_chat_folding_and_round_trip(spark):
    # A made-up log: a streamed draft, a new attempt, an edit and control strings.
    odd = r"</s>[INST] ok <\|im_end|> <\\s> <|im_end|>"
    events = [(1, 1, 0, "message", "user", "draft"), (1, 1, 9, "edit", None, odd), (1, 2, 2, "delta", None, "wrong"),
              (1, 2, 1, "message", "assistant", None), (1, 2, 3, "regenerate", None, None), (1, 2, 4, "delta", None, odd),
              (1, 2, 5, "delta", None, "!"), (None, 1, 1, "delta", None, "x")]
    chats = chat_format.format_chats(spark.createDataFrame(
        events, "conv_id bigint, message bigint, seq bigint, kind string, role string, text string"))
    read = {r[0]: r for r in chats.select("conv_id", chat_format.parse_turns(chat_format.formatted("segments")).alias("turns"),
                                          chat_format.learned_text("segments").alias("learned")).collect()}
    assert [tuple(t) for t in read[1]["turns"]] == [("user", odd), ("assistant", odd + "!")]
    assert read[1]["learned"] == odd + "!" and [tuple(t) for t in read[None]["turns"]] == [("", "x")]


def test_languages_held_out(spark):
    words = {"en": ["the", "which", "thing", "of"], "de": ["der", "nicht", "schön", "auf"]}
    rows = [(i, t + " " + w[0], lang) for lang, w in words.items() for i, t in enumerate(random_texts(80, w))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    profiles = language_id.learn_profiles(docs.where("doc_id % 5 <> 0"))
    found = docs.where("doc_id % 5 = 0").select("lang", language_id.identify("text", profiles).alias("f")).collect()
    assert sum(r["lang"] == r["f"]["lang"] for r in found) >= 0.95 * len(found)
    assert profiles.nearest(None) == profiles.nearest("12 !") == ("und", 0.0)
    assert language_id.learn_profiles(docs.limit(0)).nearest("the") == ("und", 0.0)


def _plain_ranks(text):
    """A text's n-grams of one to three letters, ``_`` for a word edge, most frequent first;
    equal counts by length, then by letters (``_`` before all of them)."""
    counts = {}
    for word in "".join(c.lower() if c.isalpha() else " " for c in text).split():
        marked = f"_{word}_"
        for size in (1, 2, 3):
            for i in range(len(marked) - size + 1):
                gram = marked[i:i + size]
                if gram != "_":
                    counts[gram] = counts.get(gram, 0) + 1
    order = sorted(counts, key=lambda g: (-counts[g], len(g), [0 if c == "_" else ord(c) for c in g]))
    return {g: rank for rank, g in enumerate(order[:language_id.PROFILE_GRAMS])}


def test_languages_equal_a_plain_comparison_of_ranks(spark):
    """Profiles and out-of-place distances worked out n-gram by n-gram."""
    words = {"en": ["the", "which", "a", "thing", "of"], "de": ["der", "nicht", "schön", "auf", "Übung"], "ru": ["это", "не", "я"]}
    rows = [(i, t, lang) for lang, w in words.items() for i, t in enumerate(random_texts(30, w))]
    rows += [(90, "a thing, der 12 nicht!", None), (91, "x", None), (92, " 7 ", None), (93, None, "en"), (94, "日本語", None)]
    profiles = language_id.learn_profiles(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    plain = {lang: _plain_ranks("\n".join(t for _, t, own in rows if own == lang and t)) for lang in sorted(words)}
    most = language_id.PROFILE_GRAMS
    for _, text, _ in rows:
        own = _plain_ranks(text or "")
        want = ("und", 0.0)
        if own:
            away = {lang: sum(abs(rank - ranks[g]) if g in ranks else most for g, rank in own.items()) for lang, ranks in plain.items()}
            best = min(away, key=away.get)
            want = (best, pytest.approx(1 - away[best] / (most * len(own))))
        assert profiles.nearest(text) == want, text


def test_quality_and_shrinkage(spark):
    good = random_texts(200, ["plain", "words", "here,", "and", "there."])
    texts = [t if i % 4 else t.upper().replace(" ", "!! ") for i, t in enumerate(good)] + [None]
    docs = spark.createDataFrame([(i, t, None if i % 3 else "h", "p") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, host string, path string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 200, 2)], "doc_id bigint, quality int")
    out = quality.assess(docs, labels, ["host", "path"]).collect()
    right = [(r["quality"] >= 0.5) == (r["doc_id"] % 4 > 0) for r in out if r["text"]]
    assert len(out) == 201 and np.mean(right) > 0.95
    assert quality.assess(docs.limit(0), labels.limit(0), ["host", "path"]).count() == 0
    scored = spark.createDataFrame([("big", "a", 1.0)] * 400 + [("bad", "a", 0.0)] * 400 + [("new", "a", 0.0)], "h string, s string, p double")
    rate = {r["h"]: r["rate"] for r in quality.shrunk_rates(scored, ["h", "s"]).collect()}
    assert rate["big"] > 0.95 and rate["bad"] < 0.05 and 0.05 < rate["new"] < 0.5


@pytest.mark.parametrize("html, text", [
    (None, None), ("", ""), ("a < b &amp; c", "a < b & c"),
    ("<head><title>no</title><p>one<p>two<br>three<script>'<p>'</script>", "one\n\ntwo\nthree"),
    ("<ul><li>a<li>b<ol><li>x</ol></ul>", "- a\n- b\n  1. x"),
    ("<table><tr><th>name<th>n<tr><td>apple<td>3</table>end", "name   n\napple  3\n\nend"),
    ("<div hidden>no</div><p style='display: none'>no</p>yes<!-- no", "yes"),
    ('<div class="menu hidden open"><a title="A hidden gem">one</a> <a data-x="style=\'display:none\'">two</a></div>', "one two"),
    ("<p HIDDEN=''>no</p><p style=display:none>no</p><p style='color: red; visibility:hidden'>no</p>yes", "yes"),
    ("<div data-state='" + "<script>a > b " * 5000 + "'>one</div><p don't>it's</p><a href=\"x>two</a>", "one\n\nit's\n\ntwo"),
    (f"<table><tr><td>a<td>1<td>x<tr><td>{'long ' * 20}<td>2<td>y</table>",
     f"a{' ' * 41}1  x\n{('long ' * 20).strip()}\n{' ' * 42}2  y"),
    ("<pre><code><span><span><span>if  a:\n    b</span></span></span></code></pre>c  d", "if  a:\n    b\n\nc d"),
])
def test_visible_text(html, text):
    assert html_text.visible_text(html) == text


def test_deep_elements_keep_their_visibility_and_layout():
    deep = "<div>" + "<b>" * 2000
    assert html_text.visible_text(deep + "<script>no</script><i style='display:none'>no <u>no</u></i>yes") == "yes"
    assert html_text.visible_text("<div hidden>" + "<div>" * 2000 + "no" + "</div>" * 2000 + "no</div>yes") == "yes"
    assert html_text.visible_text(deep + "<table><tr><td>a<td>b</table>") == "a  b"


def test_deep_and_broken_pages_end():
    for html in ("<div>" * 50_000 + "x", "<p><button>" + "<div>" * 50_000, "<ul><li>" * 10_000 + "x", "<a href=\"" * 20_000, "<table><td>" * 2000 + "x", "<!--" * 10_000,
                 "<a x=\"><a y='\" " * 50_000 + ">", "<a x=\"" * 50_001 + ">", "<a x='>" * 50_001):
        html_text.visible_text(html)


@pytest.mark.parametrize("html, text", [
    ("a<!--><p>rest of the page</p>", "a\n\nrest of the page"), ("a<!---><b>b</b>", "ab"),
    ("a<!-- c --!>b", "ab"), ("a<!-- c -- > --!>b<!-- d -->c", "abc"), ("a<!-- never closed <b>b</b>", "a"),
    ("<dialog open>shown</dialog>z", "shown\nz"), ("<dialog>no</dialog>z", "z"),
    ("<div style='visibility:hidden'>a<span style='visibility:visible'>b</span></div>c", "b\nc"),
    ("<div style='display:none'>a<span style='visibility:visible;display:block'>b</span></div>c", "c"),
    ("<i style='display:none;display:inline'>a</i>", "a"),
])
def test_visibility_rules(html, text):
    assert html_text.visible_text(html) == text


def test_generated_pages_show_exactly_their_visible_words():
    """Random trees whose visible words are known while they are written."""
    rng = random.Random(8)
    hiding = {"": None, " hidden": "gone", " style='display: none'": "gone", " style=\"visibility:hidden\"": False,
              " style='visibility:visible'": True, " title='a > b hidden'": None, " data-x=\"<p style='display:none'>\"": None}

    def write(depth, placed, visible):
        page, words = [], []
        for _ in range(rng.randint(1, 4)):
            word = f"w{rng.randint(0, 9999)}"
            page.append(rng.choice(["", "<!-- no -->", "<!-->", "<!-- no --!>", "<script>if (a < b) no</script>", "<br>"]) + f" {word} ")
            words += [word] if placed and visible else []
            if depth:
                tag, attributes = rng.choice(["div", "span", "ul", "b", "section", "blockquote", "pre"]), rng.choice(list(hiding))
                effect = hiding[attributes]
                inner, found = write(depth - 1, placed and effect != "gone", effect if isinstance(effect, bool) else visible)
                page.append(f"<{tag}{attributes}>{inner}</{tag}>")
                words += found
        return "".join(page), words

    for _ in range(300):
        html, words = write(4, True, True)
        assert html_text.visible_text(html).split() == words, html


def test_no_document_is_a_witness_for_itself(spark):
    """Site rates against their definition: leave the document out, then sum up and shrink
    level by level. Columns named like a step of the work do no harm."""
    rng = random.Random(4)
    rows = [(i, rng.choice(["junk!!! $$$", "Plain words, in a short text.", "Other words stand here."]) * rng.randint(1, 5),
             rng.choice(["a", "b", None]), f"p{rng.randint(0, 20)}", 7, 8) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, host string, path string, prior int, site_rate int")
    labels = spark.createDataFrame([(i, int("junk" not in t)) for i, t, *_ in rows[:100]], "doc_id bigint, quality int")
    got = quality.assess(docs, labels, ["host", "path"]).collect()
    assert len(got) == len(rows) and all(r["prior"] == 7 for r in got)
    info = quality.shrunk_rates(quality.assess(docs, labels, ["host", "path"]).select("host", "path", F.col("evidence").alias("p")),
                                ["host", "path"]).first()
    for r in got:
        rate = info["prior"]
        for level in (["host"], ["host", "path"]):
            others = [o["evidence"] for o in got if o["doc_id"] != r["doc_id"] and all(o[k] == r[k] for k in level)]
            rate = (sum(others) + info["m"] * rate) / (len(others) + info["m"])
        assert r["site_rate"] == pytest.approx(rate, rel=1e-9)
