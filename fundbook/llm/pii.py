"""Personal data: find and redact e-mail addresses, IP addresses, payment
card numbers and phone numbers.

Strict patterns give base spans, which always count.  Loose patterns then
propose further candidates: numbers grouped like a phone or card number but
without prefix or valid check digit, and addresses spelled out against
harvesters.  Gradient-boosted trees, trained with Spark ML on a small
labelled table, score each candidate by its format and its context.  Held-out
labelled candidates set the score from which a candidate of each kind counts.
The trees become one column expression, so documents pass through a projection
without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundbook.llm.expressions import BLOCK, find_spans, in_blocks, let, no_spans, run_along, spans_text

KINDS = ("email", "ip", "card", "phone")

# The leading group of each pattern starts a match only where a run of its
# characters starts (or the last match ended), which finds the same matches
# without searching a long run again from each of its characters.
_LOCAL, _OCTET = "[A-Za-z0-9._%+-]", r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})?"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Candidate generators: loose formats, by the kind they'd be.
LOOSE = (
    ("card", r"(?<![0-9A-Za-z.,_-])[0-9]{4}(?:[\x20-]?[0-9]{4}){2}[\x20-]?[0-9]{3,4}(?![0-9A-Za-z_-])"),
    ("phone", r"(?<![0-9A-Za-z.,_+-])(?:\([0-9]{3}\)|[0-9]{3})[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9A-Za-z_-])"),
    (
        "email",
        r"(?i)(?<![a-z0-9])[a-z0-9][a-z0-9._-]{0,40}\x20?(?:\x20at\x20|[\[(]at[\])])\x20?"
        r"[a-z0-9-]{1,40}\x20?(?:\x20dot\x20|[\[(]dot[\])])\x20?[a-z]{2,10}(?![a-z])",
    ),
)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(text: Column) -> Column:
    """Whether the digits of a text pass the card check sum."""
    ordered = F.reverse(F.split(_digits(text), ""))
    value = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    total = F.aggregate(
        F.transform(ordered, lambda d, i: value(F.coalesce(d.try_cast("int"), F.lit(0)), i)), F.lit(0), lambda a, b: a + b
    )
    return total % 10 == 0


def base_spans(text: Column) -> Column:
    """Spans of the strict patterns, by kind, then by start."""
    n = lambda s: F.length(_digits(s["text"]))
    checks = {
        "email": (EMAIL, None),
        "ip": (IP, lambda s: s["text"].rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
        "card": (CARD, lambda s: n(s).between(13, 19) & luhn(s["text"])),
        "phone": (PHONE, lambda s: n(s).between(9, 15)),
    }
    found = [
        F.filter(find_spans(text, pattern, kind), check) if check else find_spans(text, pattern, kind)
        for kind, (pattern, check) in checks.items()
    ]
    return F.concat(*found)


#: Words before a number that speak for or against personal data.
PHONE_WORDS = r"(?i)(?:phone|tel|call|fax|mobile|cell|text|dial)[a-z]*[.: ]*$"
CARD_WORDS = r"(?i)(?:card|visa|amex|credit|debit|payment|account)[a-z]*[.: ]*$"
EMAIL_WORDS = r"(?i)(?:mail|write|contact|reach)[a-z]*(?:\x20(?:to|me|us|is))?[.: ]*$"
OTHER_WORDS = r"(?i)(?:order|invoice|isbn|issn|version|serial|part|item|ref|id|no|number|sku|patent|build)[.:# ]*$"

#: How a spelled-out address ends, and a sentence with "at" and "dot" rarely does.
TOP_DOMAIN = (
    r"(?i)[^a-z](?:com|net|org|edu|gov|mil|int|info|biz|name|pro|app|dev|xyz|online|site|shop|store|tech|cloud|blog|email"
    r"|(?!am|an|as|at|be|by|do|go|he|if|in|is|it|me|my|no|of|on|or|so|to|up|us|we)[a-z]{2})$"
)

#: What the trees read from a candidate span.
FEATURES = {
    "digits": lambda s: F.length(_digits(s["text"])).cast("double"),
    "separators": lambda s: F.regexp_count(s["text"], F.lit(r"[\x20().-]")).cast("double"),
    "check_digit": lambda s: ((F.length(_digits(s["text"])) >= 13) & luhn(s["text"])).cast("double"),
    "spelled": lambda s: s["text"].rlike("(?i)dot").cast("double"),
    "bracketed": lambda s: s["text"].rlike(r"[\[(]").cast("double"),
    "top_domain": lambda s: s["text"].rlike(TOP_DOMAIN).cast("double"),
    "email_word": lambda s: s["before"].rlike(EMAIL_WORDS).cast("double"),
    "phone_word": lambda s: s["before"].rlike(PHONE_WORDS).cast("double"),
    "card_word": lambda s: s["before"].rlike(CARD_WORDS).cast("double"),
    "other_word": lambda s: s["before"].rlike(OTHER_WORDS).cast("double"),
    "among_numbers": lambda s: (
        s["text"].rlike("[0-9]{3}")
        & (s["before"].rlike(r"[0-9][\x20.,;:-]*$") | s["after"].rlike(r"^[\x20.,;:-]*[0-9]"))
    ).cast("double"),
}

#: The labelled table: made-up contexts and formats with label 1 (personal) or 0.  {} is the number.
#: A card number with a wrong check digit counts if it is grouped like one or called a card, ten digits in a row if
#: they are called a phone number.
EXAMPLES = (
    (1, ("call {} today", "phone: {}.", "Fax {}", "text {} now"), ("(555) 010-4477", "555-010-4477", "555.010.4477", "5550104477")),
    (1, ("and {} the", "it was {} then", "{}"), ("(555) 010-4477", "555-010-4477", "555.010.4477")),
    (1, ("my card {} expires", "Visa {}.", "credit card: {}"), ("5105 1051 0510 5101", "5105105105105101", "5105-1051-0510-5101")),
    (1, ("and {} the", "it was {} then", "{}"), ("5105 1051 0510 5101", "5105-1051-0510-5101")),
    (1, ("and {} the", "12 {} 17", "3 {} 9", "and 7; {}"), ("4111 1111 1111 1111", "4111111111111111")),
    (1, ("write to {}.", "contact {} or", "and {} the"), ("jane (at) example (dot) org", "jane[at]example[dot]museum", "jane at example dot org")),
    (1, ("write to {}.", "contact {} or", "e-mail: {}"), ("jane at example dot museum", "jane at example dot us")),
    (0, ("order {} was", "invoice {}.", "part no. {}", "id: {}", "serial {}"), ("5550104477", "555-010-4477", "5105105105105101", "555 010 4477")),
    (0, ("12 {} 17", "4.5, {}, 88", "3 {} 9", "and 7; {}"), ("5550104477", "555 010 4477", "5105 1051 0510 5101", "5105105105105101")),
    (0, ("and {} the", "it was {} then", "{}"), ("5550104477", "5105105105105101")),
    (0, ("we {} it", "they {} them", "{}"), ("look at every dot under", "stop at one dot in")),
)

#: Labelled likewise, in other words and numbers: the trees aren't fitted on these, they set the thresholds.
HELD_OUT = (
    (1, ("dial {} after", "Mobile: {}", "her cell {},"), ("(555) 019-2836", "555-019-2836", "555 019 2836", "5550192836")),
    (1, ("with {} on", "from {} to", "| {} |"), ("(555) 019-2836", "555-019-2836", "555.019.2836")),
    (1, ("debit card {} was", "Amex: {}", "payment {} by"), ("6011 0009 9013 9425", "6011000990139425", "3782-8224-6310-006")),
    (1, ("with {} on", "from {} to", "| {} |"), ("6011 0009 9013 9425", "6011-0009-9013-9425")),
    (1, ("with {} on", "88, 5 {} 3", "{} 42"), ("5555 5555 5555 4444", "5555555555554444", "378282246310005")),
    (1, ("with {} on", "reach me: {}", "| {} |"), ("sam.b (at) example (dot) net", "sam[at]example[dot]travel", "sam at example dot com", "sam at example dot de")),
    (1, ("mail {} for", "reach {}."), ("sam at example dot travel", "sam at example dot it")),
    (0, ("ISBN {}", "sku {} is", "version {},", "build: {}"), ("5550192836", "555-019-2836", "6011000990139425", "555 019 2836")),
    (0, ("88, 5 {} 3", "{} 42", "1; {}; 2"), ("5550192836", "555 019 2836", "6011 0009 9013 9425", "6011000990139425")),
    (0, ("with {} on", "from {} to", "| {} |"), ("5550192836", "6011000990139425", "378282246310006")),
    (0, ("I {} all", "you {} again", "{}"), ("point at the dot above", "meet at this dot on")),
)

#: Of the held-out candidates that a kind's threshold selects, at least this share is personal data.
PRECISION = 0.95


@dataclass(frozen=True)
class PiiModel:
    """Fitted trees, and the least probability that counts for each kind of candidate."""

    trees: GBTClassificationModel
    thresholds: dict[str, float]


def labelled_candidates(spark: SparkSession) -> DataFrame:
    """Kind, features and labels of the candidates in the made-up contexts: a
    few hundred rows, the only ones that the model is trained on."""
    rows = [
        (held_out, label, context.replace("{}", number))
        for held_out, examples in ((False, EXAMPLES), (True, HELD_OUT))
        for label, contexts, numbers in examples
        for context in contexts
        for number in numbers
    ]
    table = reduce(
        DataFrame.unionByName,
        [
            spark.range(1).select(
                F.explode(F.array(*[F.lit(t) for h, n, t in rows if (h, n) == (held_out, label)])).alias("text"),
                F.lit(float(label)).alias("label"),
                F.lit(held_out).alias("held_out"),
            )
            for held_out in (False, True)
            for label in (0, 1)
        ],
    )
    spans = table.select(F.explode(loose_spans(F.col("text"))).alias("s"), "label", "held_out")
    return spans.select("held_out", "label", "s.kind", *[f(F.col("s")).alias(name) for name, f in FEATURES.items()])


def loose_spans(text: Column) -> Column:
    """Candidates of every generator.  Only texts with a spelled-out dot are
    searched for spelled-out addresses."""
    spelled = text.rlike(r"(?i)[\x20(\[]dot[\x20)\]]")
    found = [find_spans(text, pattern, kind) for kind, pattern in LOOSE[:-1]]
    return F.concat(*found, F.when(spelled, find_spans(text, LOOSE[-1][1], LOOSE[-1][0])).otherwise(no_spans()))


def train_pii_model(labelled: DataFrame) -> PiiModel:
    labelled = labelled.coalesce(1).cache()
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(labelled.where(~F.col("held_out")))
    trees = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.5, seed=7).fit(rows)
    scored = labelled.where("held_out").select("kind", "label", _score(trees, F.struct(*FEATURES)).alias("score")).collect()
    labelled.unpersist()
    return PiiModel(trees, {kind: threshold([(r.score, r.label) for r in scored if r.kind == kind]) for kind, _ in LOOSE})


def threshold(scored: list[tuple[float, float]], precision: float = PRECISION) -> float:
    """The lowest score from which on at least ``precision`` of the labels
    are 1; infinite if there is none."""
    for least in sorted({score for score, _ in scored}):
        labels = [label for score, label in scored if score >= least]
        if sum(labels) >= precision * len(labels):
            return least
    return float("inf")


def _tree(node, features: list[Column]) -> Column:
    """A fitted regression tree as nested conditions."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(node.prediction())
    split = node.split()
    left, right = _tree(node.leftChild(), features), _tree(node.rightChild(), features)
    return F.when(features[split.featureIndex()] <= split.threshold(), left).otherwise(right)


def _score(trees: GBTClassificationModel, features: Column) -> Column:
    """The trees' probability for a struct of features."""
    inputs = [features[name] for name in FEATURES]
    votes = [F.lit(w) * _tree(t._call_java("rootNode"), inputs) for t, w in zip(trees.trees, trees.treeWeights)]
    return 1 / (1 + F.exp(-2 * reduce(lambda a, b: a + b, votes)))


def is_likely(model: PiiModel, span: Column) -> Column:
    """Whether a candidate's probability reaches its kind's threshold."""
    features = F.struct(*[f(span).alias(name) for name, f in FEATURES.items()])
    least = reduce(lambda rest, kind: F.when(span["kind"] == kind, F.lit(model.thresholds[kind])).otherwise(rest), model.thresholds, F.lit(None))
    return let(features, lambda read: _score(model.trees, read)) >= least


def _by_start(spans: Column) -> Column:
    """Spans by start, the longest first."""
    order = lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"])
    return F.array_sort(spans, order)


def _without_overlaps(spans: Column) -> Column:
    """Spans by start; one that starts inside the last kept span goes."""
    none = F.filter(spans, lambda _: F.lit(False))
    state = lambda end, kept: F.struct(end.alias("end"), kept.alias("kept"))
    keep = lambda acc, s: F.when(
        s["start"] >= acc["end"], state(s["end"], F.concat(acc["kept"], F.array(s)))
    ).otherwise(acc)

    def keep_block(acc: Column, block: Column) -> Column:
        return let(
            F.aggregate(block, state(acc["end"], none), keep),
            lambda own: state(own["end"], F.concat(acc["kept"], F.array(own["kept"]))),
        )

    start = state(F.lit(-1), F.filter(F.array(none), lambda _: F.lit(False)))
    return F.flatten(let(_by_start(spans), lambda ordered: F.aggregate(in_blocks(ordered), start, keep_block))["kept"])


def _apart_from(candidates: Column, base: Column) -> Column:
    """Candidates that overlap no base span.

    Both go into one array by start.  A candidate is free if the base spans
    before it end by its start and those after it start no earlier than its
    end; running maxima along the array, both ways, give these places.
    """
    far = F.lit(2**31 - 1)
    marked = lambda spans, is_base: F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.lit(not is_base).alias("loose"), s["end"].alias("end"), s.alias("span"))
    )

    def free(ordered: Column) -> Column:
        ends = F.transform(ordered, lambda s: F.when(s["loose"], F.lit(0)).otherwise(s["end"]))
        starts = F.transform(F.reverse(ordered), lambda s: F.when(s["loose"], F.lit(0)).otherwise(far - s["start"]))
        places = F.struct(run_along(ends, F.greatest).alias("before"), run_along(starts, F.greatest).alias("after"))

        def kept(at: Column) -> Column:
            apart = lambda s, i: s["loose"] & (F.get(at["before"], i) <= s["start"]) & (
                far - F.get(at["after"], F.size(ordered) - 1 - i) >= s["end"]
            )
            return F.transform(F.filter(ordered, apart), lambda s: s["span"])

        return let(places, kept)

    both = F.concat(marked(base, True), marked(candidates, False))
    return F.when((F.size(base) == 0) | (F.size(candidates) == 0), candidates).otherwise(let(F.sort_array(both), free))


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``base_pii`` (strict spans) and ``pii`` (those and the candidates
    that the trees select), both by kind and start.

    Null and empty texts have none.  A candidate that overlaps a base span
    or an earlier selected one adds nothing.  Repeated rows are treated
    alike; columns named like the added ones are replaced.
    """
    def selected(base: Column) -> Column:
        free = let(loose_spans(F.col("text")), lambda loose: _apart_from(loose, base))
        likely = F.filter(free, lambda c: is_likely(model, c))
        added = let(likely, lambda x: F.when(F.size(x) > 1, _without_overlaps(x)).otherwise(x))
        return F.struct(base.alias("base"), added.alias("added"))

    found = docs.withColumn("_pii", let(base_spans(F.coalesce("text", F.lit(""))), selected))
    base, added = F.col("_pii.base"), F.col("_pii.added")
    every = F.when(F.coalesce(F.size(added), F.lit(0)) == 0, base).otherwise(
        F.concat(*[F.sort_array(_of_kind(F.concat(base, added), kind)) for kind in KINDS])
    )
    return found.withColumns({"base_pii": base, "pii": every}).drop("_pii")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets."""

    def cut(ordered: Column) -> Column:
        def written(reach: Column) -> Column:  # how far the text is done before each span
            def block(first: Column) -> Column:
                base, end = F.get(reach, first), F.get(reach, F.least(first + BLOCK, F.size(ordered)))

                def piece(own: Column, s: Column, pos: Column) -> Column:
                    gap = F.substr(own, pos - base + 1, F.greatest(s["start"], pos) - pos)
                    mark = F.when(s["end"] > pos, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
                    return F.concat(gap, mark)

                spans_here = F.slice(ordered, first + 1, BLOCK)
                return let(
                    F.substr(text, base + 1, end - base),
                    lambda own: F.array_join(F.transform(spans_here, lambda s, i: piece(own, s, F.get(reach, first + i))), ""),
                )

            firsts = F.sequence(F.lit(0), F.greatest(F.size(ordered) - 1, F.lit(0)), F.lit(BLOCK))
            return F.concat(F.array_join(F.transform(firsts, block), ""), F.substr(text, F.element_at(reach, -1) + 1))

        return let(run_along(F.transform(ordered, lambda s: s["end"]), F.greatest), written)

    return F.when(F.size(spans) > 0, let(_by_start(spans), cut)).otherwise(text)


def document_pii(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict
    spans, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_pii(docs, train_pii_model(labelled_candidates(spark)))
    count = lambda kind: F.size(_of_kind(F.col("base_pii"), kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(spans_text(F.col("base_pii")), 256).alias("base_sha256"),
        spans_text(F.col("pii")).alias("spans"),
    )
