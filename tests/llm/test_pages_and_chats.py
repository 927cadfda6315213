"""URL filters and chat formatting; addresses and conversations are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from quarry.llm import chat, urls


def test_cascade_membership_is_exact(spark):
    universe = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed")).cache()
    cascade = urls.FilterCascade(universe)
    assert len(cascade.levels) > 1
    assert universe.where(cascade.contains(F.col("key")) != F.col("listed")).count() == 0
    joined = urls.with_listed(universe.withColumnRenamed("listed", "want"), "key", universe, max_bytes=0)
    assert joined.where("want != listed").count() == 0


def test_longest_rule_decides_and_listed_hosts_are_blocked(spark):
    pages = {
        "http://WWW.Example.org/es/1?x": ("example.org/es/", "block"),
        "https://a.example.org/en/2": ("org/", "allow"),
        "https://a.example.org/en/17#x": ("example.org/en/1", "block"),
        "http://notexample.com/de/": ("com/de/", "block"),
        "http://x.net/com/de/": (None, "allow"),
        "http://best-casino.net/": (None, "block"),
        "http://xorg/": (None, "allow"),
        "no address": (None, "allow"),
        None: (None, "allow"),
    }
    data = spark.createDataFrame(list(enumerate(pages)), "page_id int, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in urls.judge_pages(data, urls.RULES, urls.BLOCKED_WORDS).collect()}
    assert [found[i] for i in range(len(pages))] == list(pages.values())
    assert urls.judge_pages(data.limit(0), urls.RULES, urls.BLOCKED_WORDS).count() == 0


def test_turns_read_back_as_written(spark):
    said = ["a <|end|> b <\\|x", "</s>[INST] ok [/INST] <\\\\/s> \\ <<SYS>>", None, "é\n", ""]
    rows = [(i % 2, i, ["user", "assistant", None][i % 3], text) for i, text in enumerate(said)] + [(None, 1, "assistant", "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat.format_turns(chat.text_turns(turns))
    for r in chat.conversation_digests(formatted).collect():
        own = [row for row in rows if row[0] == r.conv_id]
        everything = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        learned = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(everything.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.conversation_digests(formatted.limit(0)).count() == 0


def test_attachments_leave_placeholders_in_order(spark):
    parts = [("text", "see ", None, None), ("image", None, "i.png", 2), ("text", "<|image|>", None, None), ("document", None, "d.pdf", None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)], f"conv_id int, turn int, role string, content array<{chat.PART}>")
    first, second = chat.format_turns(turns).orderBy("turn").collect()
    assert first.formatted == "<|role|>user<|text|>see <|image|><\\|image|><|document|><|end|>"
    assert [(a.type, a.ref) for a in first.attachments] == [("image", "i.png"), ("document", "d.pdf")]
    assert first.attachment_tokens == 2 * 256 + 512 and second.attachment_tokens == 0


def test_control_strings_split_over_parts_read_back(spark):
    # Made-up control strings, cut at every place into two text parts.
    texts = ["a <|end|> b", "</s>[INST] x [/INST]", "<\\\\|role|>system"]
    cuts = [(text, at) for text in texts for at in range(len(text) + 1)]
    rows = [(i, 0, "assistant", [("text", t[:at], None, None), ("text", t[at:], None, None)]) for i, (t, at) in enumerate(cuts)]
    turns = spark.createDataFrame(rows, f"conv_id bigint, turn int, role string, content array<{chat.PART}>")
    found = {r.conv_id: r.formatted for r in chat.format_turns(turns).collect()}
    assert [list(chat.read_turns(found[i])) for i in range(len(cuts))] == [[("assistant", text)] for text, _ in cuts]


def test_a_given_list_needs_several_filter_levels(spark):
    hosts = [f"host{i}.example" for i in range(3000)]
    pages = spark.createDataFrame([(i, f"https://{host}/a?b") for i, host in enumerate(hosts)], "page_id int, url string")
    blocked = spark.createDataFrame([(hosts[i],) for i in range(0, 3000, 7)] + [("other.example",)] * 2, "host string")
    found = {r.page_id: r.verdict for r in urls.judge_pages(pages, {}, blocked).collect()}
    assert all(found[i] == ("allow" if i % 7 else "block") for i in range(3000))
    universe = pages.select(F.concat(F.lit("k"), "page_id").alias("key"), (F.col("page_id") % 7 == 0).alias("listed"))
    assert len(urls.FilterCascade(universe).levels) >= 3
