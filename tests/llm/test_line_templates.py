import random
from collections import Counter, defaultdict
from math import ceil

from epiboard.llm.line_templates import drop_recurring_lines

SHARED = "This passage stands in several documents and names nobody at all"


def rows_of(df):
    return {row.doc_id: row.text for row in df.collect()}


def test_recurring_lines_stay_once(spark):
    own = ["The quick brown fox jumps over it", "Rivers run slowly to the far sea",
           "Nobody knows what the clerk wrote then", "Old maps show a road through here"]
    texts = {n: f"{line}\n{SHARED}\nshort line" for n, line in enumerate(own, 1)}
    texts |= {5: f"{SHARED}\n{SHARED}", 6: "only here are these seven words written\n" * 3, 7: "", 8: "\n\n"}
    df = spark.createDataFrame([(n, text, "x") for n, text in texts.items()] + [(None, SHARED, "x")],
                               "doc_id long, text string, line string")
    found = drop_recurring_lines(df, dropped="gone")
    assert found.columns == [*df.columns, "gone"]
    kept = rows_of(found)
    assert kept[1] == texts[1]
    assert all(kept[n] == f"{own[n - 1]}\nshort line" for n in (2, 3, 4))
    assert kept[5] == "" and kept[None] == SHARED
    assert all(kept[n] == texts[n] for n in (6, 7, 8))


def test_variable_fields(spark):
    # Made-up names and numbers in lines of one template.
    names = ["Ada", "Ben", "Cleo", "Dan", "Eve"]
    texts = [(n, f"Page {n} of 90 was printed for {name} on a Monday morning") for n, name in enumerate(names)]
    texts += [(10, "Page 3 of 90 was burnt by some angry reader late last night")]
    kept = rows_of(drop_recurring_lines(spark.createDataFrame(texts, "doc_id long, text string")))
    assert kept[0] == texts[0][1] and kept[10] == texts[5][1]
    assert [kept[n] for n in range(1, 5)] == [""] * 4


def test_field_values_that_recur(spark):
    # Made-up names; each full name stands in one document, each part of it in many.
    pairs = [(first, last) for first in range(20) for last in range(20)]
    name = lambda kind, number: kind + chr(97 + number)
    texts = [(n, f"This page was printed for {name('Ad', first)} {name('Ber', last)} on a Monday "
                 "morning in early spring") for n, (first, last) in enumerate(pairs)]
    # A rarer template that starts alike.
    texts += [(n + 1000, f"This page was printed by {name('Ad', n % 5)} {name('Ber', n // 5)} at the "
                         "old mill near our river") for n in range(25)]
    kept = rows_of(drop_recurring_lines(spark.createDataFrame(texts, "doc_id long, text string")))
    assert {n for n, text in kept.items() if text} == {0, 1000}


def test_short_lines_need_more_documents(spark):
    # Documents that have each line; of those with fewer words, more must have it.
    enough = {"All rights are reserved.": 4, "All rights reserved.": 8, "Read more": 16, "Share": 32}
    short = {"No rights are reserved.": 3, "No rights reserved.": 7, "Read less": 15, "Print": 31}
    texts = {n: [f"{n}"] + [line for line, many in (enough | short).items() if n < many] for n in range(40)}
    df = spark.createDataFrame([(n, "\n".join(lines)) for n, lines in texts.items()],
                               "doc_id long, text string")
    kept = rows_of(drop_recurring_lines(df))
    assert kept[0].split("\n") == texts[0]
    assert all(kept[n].split("\n") == [line for line in texts[n] if line not in enough] for n in range(1, 40))


def test_repeated_ids_null_texts_and_empty_table(spark):
    df = spark.createDataFrame([(1, SHARED), (1, SHARED), (2, f"{SHARED}\na"), (2, f"b\n{SHARED}"), (3, None)],
                               "doc_id long, text string")
    assert sorted((row.doc_id, row.text or "-") for row in drop_recurring_lines(df).collect()) == [
        (1, SHARED), (1, SHARED), (2, "a"), (2, "b"), (3, "-")]
    assert drop_recurring_lines(df.limit(0)).collect() == []


def test_tables(spark, sf001):
    """Repeated lines go but for the first; a line that goes has its like elsewhere."""
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    before, after = rows_of(documents), rows_of(drop_recurring_lines(documents))
    mask = lambda line: ["<*>" if set(word) & set("0123456789") else word for word in line.split()]
    leaves, owners = {}, {}
    for name, text in before.items():
        for words in map(mask, text.split("\n")):
            if words:
                leaves.setdefault((len(words), *words[:4]), []).append((name, words))
                owners.setdefault(tuple(words), set()).add(name)
    least = lambda words: 2 ** max(1, 6 - len(words))
    for name, text in before.items():
        gone = text.split("\n")
        for line in after[name].split("\n") if after[name] else []:
            gone.remove(line)
            having = owners.get(tuple(mask(line)), {name})
            assert name == min(having) or len(having) < least(mask(line))
        for words in filter(None, map(mask, gone)):
            alike = [other for other, others in leaves[len(words), *words[:4]] if other < name
                     and sum(map(str.__eq__, words, others)) >= 0.8 * len(words)]
            assert alike


def test_lines_that_differ_in_their_last_word_stay(spark):
    # Made-up lines with the same leading words; each stands in one document.
    dice = random.Random(1)
    names = sorted({"".join(dice.choices("abcdefghijklmnop", k=9)) for _ in range(6000)})
    texts = [(n, f"The letter was for {name}") for n, name in enumerate(names)]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    assert rows_of(drop_recurring_lines(df)) == dict(texts)


def plain_drop(texts):
    """The rules stated over whole words, with everything in memory."""
    lines = []
    for name, text in texts.items():
        for number, line in enumerate(text.split("\n")):
            if words := line.split():
                digits = [any(map(str.isdigit, word)) for word in words]
                if not (len(words) < 5 and all(digits)):
                    words = ["<*>" if digit else word for word, digit in zip(words, digits)]
                lines.append((name, number, tuple(words)))
    many = Counter(words for _, words in {(name, words) for name, _, words in lines})

    def common(groups):
        """Each content's recurring words by number of lines, and the lines of its rarest fixed word."""
        counts = Counter()
        for group, words, places in groups:
            for place in places:
                counts[group, place] += many[words]
        found = {}
        for group, words, places in groups:
            kept = sorted(((counts[group, place], place) for place in places if counts[group, place] > 1), reverse=True)
            needed = max(1, ceil(0.8 * len(words)) - 4)
            if len(kept) >= needed:
                found[words] = group, kept, kept[needed - 1][0]
        return found

    first = common([((len(words), *words[:4]), words, list(enumerate(words[4:]))) for words in many])
    second = common([((group, least), words, [place for _, place in kept])
                     for words, (group, kept, least) in first.items()])
    template = {words: words for words in many if many[words] > 1}
    template |= {words: (group, frozenset(place for count, place in kept if count > 0.5 * least))
                 for words, (group, kept, least) in second.items()}
    owners = defaultdict(set)
    for name, _, words in lines:
        if words in template:
            owners[template[words]].add(name)
    gone = {(name, number) for name, number, words in lines if words in template
            and len(having := owners[template[words]]) >= 2 ** max(1, 6 - len(words)) and name != min(having)}
    return {name: "\n".join(line for number, line in enumerate(text.split("\n")) if (name, number) not in gone)
            for name, text in texts.items()}


def test_equals_plain_rules(spark, sf001):
    dice = random.Random(8)
    # Made-up lines of few words, so that leaves, fields and templates mix in many ways.
    line = lambda: " ".join([dice.choice(["a b c d", "a b c e", "x y", "7 b c d"]),
                             *dice.choices(["k", "l", "m", "n", "12", f"own{dice.randrange(900)}"], k=dice.randrange(6))])
    texts = {n: "\n".join(line() for _ in range(dice.randrange(6))) for n in range(300)}
    texts[300] = "A long text repeats itself in every line\n" * 60_000
    texts[301] = "A long text repeats itself in every line"
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert rows_of(drop_recurring_lines(df)) == plain_drop(texts)
    documents = spark.read.parquet(f"{sf001}/documents.parquet").filter("text IS NOT NULL")
    assert rows_of(drop_recurring_lines(documents)) == plain_drop(rows_of(documents))
