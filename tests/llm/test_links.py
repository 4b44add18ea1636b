import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from indicata.llm import quotations
from indicata.llm.quotations import link_quotations, parse_message, passage_hash, passage_parts
from indicata.llm.url_lists import judge_captures, time_blocks


def at(day, hour=0):
    return dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=day)


def test_captures_are_judged_by_the_entry_in_force(spark):
    entries = spark.createDataFrame(
        [("spam.org", at(10), "block", "spam"), ("spam.org", at(200), "removed", None), ("Good.spam.org ", at(50), "allow", "news"),
         ("tie.org", at(5), "allow", "a"), ("tie.org", at(5), "block", "b"), (None, at(1), "block", "x"), ("org", None, "block", "x")],
        "domain string, listed_at timestamp, action string, category string")
    captures = [(1, "http://SPAM.org/a", at(9), None), (2, "https://u@www.spam.org:80/", at(10), "block"),
                (3, "http://good.spam.org?x", at(49), "block"), (4, "http://good.spam.org.", at(300), "allow"),
                (5, "http://spam.org", at(199, 23), "block"), (6, "http://spam.org", at(400), None),
                (7, "http://notspam.org", at(20), None), (8, None, at(20), None), (9, "http://spam.org", None, None),
                (10, "/relative", at(20), None), (11, "http://tie.org", at(6), "block"), (11, "http://tie.org", at(6), "block")]
    table = spark.createDataFrame([c[:3] + ("clash",) for c in captures], "page_id long, url string, fetched_at timestamp, action string")
    found = judge_captures(table, entries).collect()
    assert sorted((r.page_id, r.action or "", r.allowed) for r in found) == sorted((i, a or "", a != "block") for i, _, _, a in captures)
    assert judge_captures(table.limit(0), entries).count() == 0
    assert all(r.allowed for r in judge_captures(table, entries.limit(0)).collect())


def test_a_removed_subdomain_is_judged_by_its_parent(spark):
    entries = spark.createDataFrame(
        [("example.com", at(10), "block", "spam"), ("blog.example.com", at(5), "allow", "news"), ("blog.example.com", at(20), "removed", None),
         ("blog.example.com", at(40), "allow", "news")], "domain string, listed_at timestamp, action string, category string")
    captures = spark.createDataFrame([(day, "http://blog.example.com/", at(day)) for day in (15, 30, 50)],
                                     "page_id long, url string, fetched_at timestamp")
    found = {r.page_id: (r.matched_domain, r.allowed) for r in judge_captures(captures, entries).collect()}
    assert found == {15: ("blog.example.com", True), 30: ("example.com", False), 50: ("blog.example.com", True)}


def test_blocks_make_up_any_stretch_of_time(spark):
    ends = [(a, b) for a in (-750, -17, -1, 0, 3, 16, 255) for b in (-750, -16, 0, 1, 17, 256, 4099, 121_000) if a <= b]
    rows = spark.createDataFrame(ends, "a long, b long").select("a", "b", time_blocks(F.col("a"), F.col("b")).alias("blocks")).collect()
    for a, b, blocks in rows:
        spans = sorted((n * 16 ** length, (n + 1) * 16 ** length) for length, n in blocks)
        assert len(blocks) <= 150 and all(x[1] == y[0] for x, y in zip(spans, spans[1:]))
        assert (spans[0][0], spans[-1][1]) == (a, b) if a < b else not spans


def test_wrong_fetch_times_change_no_other_result(spark):
    """Against a search through all entries, with captures in the years 1 and 9999."""
    draw = random.Random(8)
    domains = ["a.org", "b.a.org", "c.b.a.org", "d.net"]
    entries = {(draw.choice(domains), at(draw.randrange(3000))): draw.choice(["block", "allow", "removed"]) for _ in range(300)}
    captures = [(i, f"https://{draw.choice(domains)}/", at(draw.randrange(-50, 3100))) for i in range(600)]
    captures += [(1000, "https://a.org", dt.datetime(1, 1, 2)), (1001, "https://c.b.a.org", dt.datetime(9999, 12, 30))]

    def judged(url, time):
        host = url.split("/")[2]
        while host:
            past = [(t, action) for (domain, t), action in entries.items() if domain == host and t <= time]
            if past and max(past)[1] != "removed":
                return host, max(past)[1]
            host = host.partition(".")[2]
        return None, None

    found = judge_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp_ntz"),
                           spark.createDataFrame([(*k, v, None) for k, v in entries.items()],
                                                 "domain string, listed_at timestamp_ntz, action string, category string"))
    assert {r.page_id: (r.matched_domain, r.action) for r in found.collect()} == {i: judged(url, t) for i, url, t in captures}


def test_quote_levels_and_introductions():
    said = parse_message("I agree.\n\nOn Monday, Kim wrote:\n> Shall we\n> meet?\n>\n> > Hello\n>> again\n\nBye")
    assert said.own == "I agree.\n\n\nBye" and [level for level, _ in said.quotes] == [1, 2]
    assert said.quotes[0][1] == parse_message("shall  we meet?").passages[0]
    assert parse_message("") == ("", [], [])


def test_conversations_from_made_up_messages(spark):
    hello = "Hello all"  # said in two places: each reply belongs to the latest before it
    rows = [(1, 10, "a", hello), (2, 20, "b", f"Hi\n> {hello}"), (3, 30, "a", "Fine\n> Hi\n>> hello ALL"), (4, 40, "c", hello),
            (5, 50, "b", f"Welcome\n> {hello}"), (6, 60, "b", f"lost\n> gone\n>> {hello}"), (7, None, "b", f"x\n> {hello}"),
            (8, 80, None, None), (9, 90, "d", f"{hello}\n> {hello}"), (9, 90, "d", f"{hello}\n> {hello}")]
    table = spark.createDataFrame([r + (0,) for r in rows], "message_id long, sent long, role string, text string, depth int")
    found = {r.message_id: (r.conversation_id, r.reply_to, r.depth, r.text) for r in link_quotations(table).collect()}
    assert found == {1: (1, None, 0, hello), 2: (1, 1, 1, "Hi"), 3: (1, 2, 2, "Fine"), 4: (4, None, 0, hello), 5: (4, 4, 1, "Welcome"),
                     6: (4, 4, 1, "lost"), 7: (7, None, 0, "x"), 8: (8, None, 0, ""), 9: (4, 4, 1, hello)}
    assert link_quotations(table.limit(0)).count() == 0


def test_trimmed_and_divided_quotes_find_their_original(spark):
    """The messages are made up."""
    long = ("the ferry to the northern islands leaves the old harbour every second morning at six\n"
            "unless a strong wind from the west keeps the captain and both of his mates at home")
    halves = long.split("\n")
    rows = [(1, 10, "Yes. We meet at the gate on Monday. Bring a lamp."), (2, 20, long), (3, 30, "Yes. No idea."),
            (4, 40, "Fine.\n> We meet at the gate on Monday."), (5, 50, f"Six?\n> {halves[0]}\nWhy?\n> {halves[1]}\nOh."),
            (6, 60, "Good\n> Yes. We meet at the gate on Monday."), (7, 70, "Which?\n> Bring a lamp.\n\n>> No idea."),
            (8, 80, "None\n> nobody said this")]
    table = spark.createDataFrame([(i, sent, "a", text) for i, sent, text in rows], "message_id long, sent long, role string, text string")
    assert {r.message_id: r.reply_to for r in link_quotations(table).collect()} == {
        1: None, 2: None, 3: None, 4: 1, 5: 2, 6: 1, 7: 1, 8: None}


def test_a_long_chain_of_replies(spark):
    rows = [(i, i, "a", f"say {i}" + (f"\n> say {i - 1}" if i else "")) for i in range(40)]
    found = link_quotations(spark.createDataFrame(rows, "message_id long, sent long, role string, text string")).collect()
    assert sorted((r.message_id, r.conversation_id, r.depth) for r in found) == [(i, 0, i) for i in range(40)]


def plain_links(messages):
    """For each message the one it answers, by looking through all earlier ones.

    The outermost level counts at which a passage, or failing that a part of one, was said
    before; among passages the latest original, among parts the one that shares most words."""
    parsed = [(sent, mid, parse_message(text or "", key=list)) for mid, sent, _, text in messages]
    for sent, mid, message in parsed:
        earlier = [(t, m, other) for t, m, other in parsed if None not in (t, sent) and t < sent]
        whole = [(level, -t, m) for level, lines in message.quotes for t, m, other in earlier
                 if passage_hash(lines) in map(passage_hash, other.passages)]
        shared = Counter()
        for level, lines in message.quotes:
            if not whole or level < min(whole)[0]:
                for part, words in passage_parts(lines).items():
                    said = [(t, m) for t, m, other in earlier if any(part in passage_parts(x) for x in other.passages)]
                    if said:
                        shared[level, max(said)] += words
        parts = [(level, -words, -t, m) for (level, (t, m)), words in shared.items()]
        yield mid, (min(parts) if parts else min(whole, default=(None,)))[-1]


def test_links_equal_a_search_over_all(spark, monkeypatch):
    """Made-up messages, a third of which say the same."""
    monkeypatch.setattr(quotations, "RANGE_ROWS", 20)
    draw, messages = random.Random(12), []
    said = [" ".join(draw.choices("to be or not is the question whether it ends".split(), k=9)) + "." for _ in range(30)]
    for i in range(240):
        own = "Thanks!" if i % 3 == 0 else " ".join(draw.sample(said, 2))
        quotes = [f"{'> ' * draw.randrange(1, 3)}{draw.choice(['Thanks!', draw.choice(said), ' '.join(draw.sample(said, 2))])}" for _ in range(draw.randrange(3))]
        messages.append((i, i, "user", "\n\n".join([own, *quotes])))
    found = link_quotations(spark.createDataFrame(messages, "message_id long, sent long, role string, text string")).collect()
    assert {r.message_id: r.reply_to for r in found} == dict(plain_links(messages))


def test_no_message_is_lost(spark):
    """Made-up messages without an id, under one id, repeated, and a very long one."""
    rows = [(None, 1, "user", "Where is the key to the old shed?"), (7, 2, "user", "Who has seen my blue umbrella?"),
            (7, 3, "user", "When does the last train leave?"), (7, 3, "user", "When does the last train leave?"), (None, None, None, None),
            (8, 4, "user", "On the hook.\n\n> Where is the key to the old shed?"), (9, 5, "user", "Me.\n\n> Who has seen my blue umbrella?"),
            (10, 6, "user", "At ten.\n\n> When does the last train leave?"), (11, 7, "user", "word and " * 100_000)]
    found = link_quotations(spark.createDataFrame(rows, "message_id long, sent long, role string, text string")).collect()
    assert len(found) == len(rows) - 1
    assert {(r.message_id, r.conversation_id, r.depth) for r in found if r.sent in (4, 5, 6)} == {(8, None, 1), (9, 7, 1), (10, 7, 1)}
