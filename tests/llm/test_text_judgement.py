"""Toxicity, personal data, urls and chat formatting; all texts and addresses are made up."""

import random

from corpus_rows import ODD_TEXTS, WORDS, frame
from pyspark.sql import functions as F

from shelfwise.llm import chat, pii, toxicity, url_filter


def test_document_labels_teach_which_sentence_offends(spark):
    draw = random.Random(4)

    def text(toxic):
        sentences = [" ".join(draw.choices(WORDS, k=8)) + "." for _ in range(6)]
        if toxic:
            sentences[3] = "you zorbling " + sentences[3]
        return " ".join(sentences)

    labels = [i % 4 == 0 for i in range(400)]
    model = toxicity.fit([text(t) for t in labels[:300]], [int(t) for t in labels[:300]])
    held_out = [(text(t), t) for t in labels[300:]]
    assert all((model.score(x)[0] >= 0.3) == t for x, t in held_out)
    toxic = next(x for x, t in held_out if t)
    worst = max(model.score(toxic)[1], key=lambda s: s["score"])
    sentence = toxic[worst["start"]:worst["end"]]
    assert "zorbling" in sentence and sentence.count(".") == 1
    rows = toxicity.score_toxicity(frame(spark), model).collect()
    assert len(rows) == len(ODD_TEXTS) and all(r.toxicity.score == 0 for r in rows)
    nothing = toxicity.learn(frame(spark, []), spark.createDataFrame([], "doc_id long, toxic int"))
    assert nothing.score("zorbling") == (0.0, [])


def test_every_labelled_document_teaches(spark):
    # Made-up texts. The labels of all but the last 60 documents in the order of their hashed ids are 0.
    ids = spark.range(9_000).orderBy(F.xxhash64("id")).toArrow()["id"].to_pylist()
    toxic = set(ids[-60:])
    docs = frame(spark, [(i, f"w{i % 97} is here. " + "you zorbling. " * (i in toxic)) for i in ids])
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in ids], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    assert model.score("w1 is here. you zorbling.")[0] >= 0.3 > model.score("w1 is here.")[0]


def test_few_texts_without_a_label_are_joined(spark):
    docs = frame(spark, [(i % 5_000, f"text {i}") for i in range(6_000)] + [(None, "no key")])
    labels = spark.createDataFrame([(i,) for i in [*range(0, 5_000, 50), 50, None]], "doc_id long")
    joined = [r.doc_id for r in toxicity._likely_in(docs, labels, "doc_id").collect()]
    assert sorted(i for i in joined if i % 50 == 0) == sorted(i % 5_000 for i in range(0, 6_000, 50))
    assert len(joined) < 130
    other_type = labels.select(F.col("doc_id").cast("string"))
    assert toxicity._likely_in(docs, other_type, "doc_id").count() == docs.count()


def spans(row):
    return [(s.kind, row.text[s.start:s.end]) for s in row.strict_spans]


def test_strict_finds_positions_and_redaction(spark):
    texts = {
        "🎉 a@b.c_d@e.f, x@y": [("email", "a@b.c"), ("email", "_d@e.f")],
        "1.2.3.4.5 999.1.1.1 01.2.3.4": [("ip", "1.2.3.4"), ("ip", "01.2.3.4")],
        "4111-1111 11111111 and 4111111111111112": [("card", "4111-1111 11111111")],
        "+1 (234) 555-7777. +1 2": [("phone", "+1 (234) 555-7777")],
        "a" * 5_000 + "9" * 5_000: [], "": [], None: [],
    }
    docs = frame(spark, list(enumerate(texts)))
    found = pii.find_personal_data(docs, pii.CandidateModel((), {}))
    rows = found.withColumn("clean", pii.redact(F.col("text"), F.col("strict_spans"))).collect()
    assert found.columns == [*docs.columns, "strict_spans", "added_spans"]
    for row in rows:
        assert spans(row) == texts[row.text] and row.added_spans == []
        clean = row.text
        for kind, part in texts[row.text]:
            clean = clean.replace(part, f"[{kind.upper()}]", 1)
        assert row.clean == clean


def test_trained_candidates_add_spans_but_never_over_strict_ones(spark):
    model = pii.CandidateModel(((1.0, ("spaces", 0.5, 1.0, -1.0)),), {"email": 0.5})
    docs = frame(spark, [(1, "write me at home dot com or a@b.cd")])
    row = pii.find_personal_data(docs, model).first()
    assert spans(row) == [("email", "a@b.cd")]
    assert [row.text[s.start:s.end] for s in row.added_spans] == ["me at home dot com"]
    assert pii.learn(frame(spark, [])).trees == ()


def test_training_finds_national_numbers_and_obfuscated_addresses(spark):
    # Made-up numbers and addresses; a third of each are in forms that no strict pattern finds.
    draw = random.Random(8)

    def text(i):
        number = f"{draw.randrange(200, 999)} {draw.randrange(200, 999)} {draw.randrange(1000, 9999)}"
        name, host = draw.choice(WORDS), draw.choice(WORDS)
        strict = i % 3 > 0
        phone = f"+1 {number}" if strict else number
        email = f"{name}@{host}.com" if strict else f"{name} at {host} dot com"
        part = f"{draw.randrange(10**9, 10**10)}"
        return f"part {part}, please call {phone} or write to {email} now", phone, email

    texts = [text(i) for i in range(900)]
    model = pii.learn(frame(spark, [(i, t[0]) for i, t in enumerate(texts[:600])]))
    found = pii.find_personal_data(frame(spark, [(i, texts[i][0]) for i in range(600, 900)]), model)
    for row in found.collect():
        _, phone, email = texts[row.doc_id]
        both = [row.text[s.start:s.end] for s in row.strict_spans + row.added_spans]
        assert sorted(x.strip() for x in both) == sorted([phone, email])


def test_training_leaves_totals_and_part_numbers_alone(spark):
    # Made-up numbers: totals and part numbers look like phone numbers without a country code.
    draw = random.Random(9)

    def text(i):
        number = f"{draw.randrange(200, 999)} {draw.randrange(200, 999)} {draw.randrange(1000, 9999)}"
        return number, [f"Contact us on +1 {number} today", f"Total sales, {number} units",
                        f"Spare part {number} is in stock", f"Contact us on {number} today"][i % 4]

    texts = [text(i) for i in range(1_200)]
    model = pii.learn(frame(spark, [(i, t[1]) for i, t in enumerate(texts[:800])]))
    found = pii.find_personal_data(frame(spark, [(i, texts[i][1]) for i in range(800, 1_200)]), model)
    for row in found.collect():
        added = [row.text[s.start:s.end].strip() for s in row.added_spans]
        assert added == ([texts[row.doc_id][0]] if row.doc_id % 4 == 3 else []), row.text


def test_training_reads_every_text(spark):
    # Made-up numbers in 40,000 texts with an odd hash: a model of those with an even one learns nothing.
    number = F.concat(F.lit("234 555 "), F.lpad(F.pmod("id", F.lit(10_000)).cast("string"), 4, "0"))
    text = F.when(F.col("id") % 2 == 0, F.concat(F.lit("Contact us on +1 "), number)).otherwise(
        F.concat(F.lit("Total sales, "), number, F.lit(" units")))
    docs = spark.range(200_000).select(F.concat(text, F.lit(" "), F.col("id") % 89).alias("text")).where(
        F.pmod(F.xxhash64("text"), F.lit(2)) == 1).limit(40_000)
    assert pii.learn(docs).trees


def test_urls_follow_the_longest_rule_then_the_links(spark):
    rules = spark.createDataFrame([("good.org", "/", "allow"), ("bad.org", "/", "block"),
                                   ("bad.org", "/ok/", "allow")],
                                  "host string, path string, verdict string")
    link = '<a href="https://{}/x">'.format
    pages = spark.createDataFrame([
        (1, "http://WWW.Good.org/a?b", link("friend.net")), (2, "http://bad.org/x", None),
        (3, "x://a.bad.org/ok/1#f", ""), (4, "http://friend.net/", link("friend.net")),
        (5, "http://farm.net/p", link("bad.org") * 3), (6, None, None), (7, "no scheme", ""),
        (8, "http://bad.org?x", "")], "page_id long, url string, html string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert {i: (r.host, r.path, r.rule, r.verdict) for i, r in rows.items() if i not in (5, 8)} == {
        1: ("www.good.org", "/a", "good.org/", "allow"), 2: ("bad.org", "/x", "bad.org/", "block"),
        3: ("a.bad.org", "/ok/1", "bad.org/ok/", "allow"), 4: ("friend.net", "/", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow")}
    # bad.org has a blocked page and one that no rule covers: half of its pages are blocked.
    assert rows[8].verdict == "block" and rows[4].trust > 0.8
    assert round(rows[5].distrust, 3) == round(0.5 * url_filter.DAMPING, 3)
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_small_amounts_of_distrust_add_up_at_a_hub(spark):
    rules = spark.createDataFrame([("bad.org", "/", "block")],
                                  "host string, path string, verdict string")
    link = '<a href="https://{}/x">'.format
    farm = [f"farm{i}.net" for i in range(1_000)]
    pages = spark.createDataFrame(
        [(0, "http://bad.org/", ""), (1, "http://hub.net/", "".join(map(link, farm)))]
        + [(i + 2, f"http://{host}/", link("bad.org")) for i, host in enumerate(farm)],
        "page_id long, url string, html string")
    hub = url_filter.judge_urls(pages, rules).where("page_id = 1").first()
    assert hub.verdict == "block" and round(hub.distrust, 6) == round(url_filter.DAMPING ** 2, 6)


def test_chats_read_back_exactly_and_hold_attachments(spark):
    control = "</s>[INST] ␛1 <|turn|> <<SYS>> [/INST]"
    turns = spark.createDataFrame([
        (1, 1, "assistant", [("text", control, None, None), ("image", None, "a.png", 2)]),
        (1, 0, "user", [("audio", None, "b.wav", None), ("text", "hi", None, None)]),
        (2, None, "as\nk", None), (2, 5, None, [("text", None, None, None)])],
        f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    formatted = chat.format_conversations(turns)
    rows = {r.conv_id: r for r in formatted.select(
        "*", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", "<|audio|>hi"),
                                                 ("assistant", control + "<|image|>")]
    assert rows[1].loss == control + "<|image|>"
    assert [tuple(a) for a in rows[1].attachments] == [("audio", "b.wav", 25), ("image", "a.png", 512)]
    assert rows[1].attachment_tokens == 537
    assert [tuple(t) for t in rows[2].turns] == [("as\nk", ""), ("", "")] and rows[2].loss == ""
    assert chat.format_conversations(turns.limit(0)).count() == 0
