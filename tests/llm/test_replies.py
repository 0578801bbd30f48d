from seatwise.llm.replies import link_replies, own_words, quote_levels

# Invented messages. Ids rise with time.
TRIP = "Is the night bus to Chiang Mai running? We are four."
ANSWER = "Yes, it leaves at nine. Please book today."
MESSAGES = {
    1: TRIP,
    2: "Lost my umbrella on the bus.",
    3: f"Someone wrote:\n> {TRIP}\n\n{ANSWER}",
    4: f"> > {TRIP}\n>\n> {ANSWER}\n\nBooked, thanks.",
    5: "> Yes, it leaves\n> at  NINE.\nFrom which platform?",    # part of it, wrapped anew
    6: "> > Lost my umbrella on the bus.\n> (a message that never arrived)\nFound it!",
    7: "> Nobody ever said this.\nHello?",
    8: None,
    9: "",
    10: TRIP,                                                     # asked again by someone else
    11: f"> {TRIP}\nStill running.",
}
PARENTS = {3: 1, 4: 3, 5: 3, 6: 2, 11: 10}


def test_levels_and_own_words():
    assert quote_levels("A wrote:\n>> x\n> y\nz") == [(-1, "A wrote:"), (2, "x"), (1, "y"), (0, "z")]
    assert own_words(MESSAGES[3]) == ANSWER


def test_replies_follow_what_they_quote(spark):
    docs = spark.createDataFrame([*MESSAGES.items(), (3, MESSAGES[3]), (None, "> x\ny")], "message_id long, text string")
    docs = docs.selectExpr("*", "1 AS level", "2 AS depth", "3 AS up")
    rows = {r["message_id"]: r for r in link_replies(docs).collect()}
    assert set(rows) == set(MESSAGES)
    assert {i: r["parent_id"] for i, r in rows.items() if r["parent_id"]} == PARENTS
    assert [i for i, r in sorted(rows.items(), key=lambda kv: kv[1]["position"]) if r["conversation_id"] == 1] == [1, 3, 4, 5]
    assert rows[4]["text"] == "Booked, thanks." and rows[4]["depth"] == 2


def test_long_chains_and_common_messages(spark):
    """Many conversations begin with the same words; one has very many turns."""
    first = "Good morning, I have a question."
    texts, want = {}, {}
    for c in range(200):
        for t in range(120 if c == 7 else 3):
            i = c * 1000 + t
            own = first if t == 0 else f"Turn {t} of talk {c}."
            before = None if t == 0 else first if t == 1 else f"Turn {t - 1} of talk {c}."
            texts[i] = own if before is None else f"> {before}\n{own}"
            want[i] = (c * 1000, t, own)
    docs = spark.createDataFrame([*texts.items()], "message_id long, text string")
    got = {r["message_id"]: (r["conversation_id"], r["position"], r["text"]) for r in link_replies(docs).collect()}
    assert got == want


def test_empty_table(spark):
    assert link_replies(spark.createDataFrame([], "message_id long, text string")).count() == 0
