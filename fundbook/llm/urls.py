"""URL filter: allow or block pages by listed rules, else by a classifier.

The longest rule that fits decides.  Other URLs go to a logistic regression
on hashed character n-grams of host and path, trained with Spark ML from a
small labelled URL table.  Its weights become one array in a column
expression, so filtering is a projection without user functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundbook.llm.expressions import let, lower_ascii

#: Words in addresses of unwanted sites: gambling, pills, loans, adult sites,
#: pirated software and advertising networks.
BLOCKED_WORDS = (
    "casino betting bets poker jackpot slots roulette blackjack gambling bingo wager bookie lottery "
    "pills viagra cialis pharma-discount weightloss dietpill steroids payday-loan quick-cash free-money get-rich "
    "win-prize lucky-winner giveaway claim-bonus bonus-code spam porn xxx adult-video cams webcam-girls hookup escort nude sexy "
    "warez torrent keygen crack-download serial-key cracked nulled free-iphone adserver ad-click clickbait popunder "
    "ads adult cheap clicks ad-track spammer spambot spam-links sex-chat free-stuff win-big banner-ads tracking-pixel "
    "affiliate-offer replica-watches fake-rolex cheap-handbags essay-writing-service"
).split()
#: Words in addresses of ordinary sites; some share letters with the others.
ALLOWED_WORDS = (
    "news blog library museum university garden kitchen weather travel history science music school nation recipes "
    "health docs wiki forum local city river mountain theatre books photo research journal radio station fiction "
    "government council tax browse sport football cricket racetracks soundtrack tracks trackside parcel-tracking "
    "pharmacy pharmacology medicine hospital clinic therapy doctor loans mortgage bank savings insurance money finance market "
    "business economy politics election law court police army climate energy water farming food restaurant hotel "
    "flights airport train bus bicycle cars engine computer software download support manual product shop store order "
    "account login contact about help search category article story archive events calendar jobs careers education "
    "student course lesson maths physics chemistry biology nature animals birds fish forest ocean island village "
    "street house building design art gallery film video games chess puzzle toys children family parents church "
    "charity volunteer community world europe africa asia america london paris berlin online service essays essex "
    "sussex middlesex scamander webcam-weather adulthood addresses better alphabet bettany slotted crackers "
    "keyboard windows winter booking cashmere the other there this that than then within whether thinking thanks author "
    "north motion action method theory breath tradition wherein reading writing hand land"
).split()
#: Address forms of both classes: {a} and {b} are words of one class, {n} is
#: an ordinary word.  Government and wiki addresses are ordinary ones only.
FORMS = [
    "{a}.com/", "www.{a}-{b}.net/{n}/7.html", "{a}{b}.biz/{n}", "best-{a}.info/en/{b}", "m.{a}s.co.uk/{n}/{n}", "my{a}.example.net/",
    "{n}.{a}.org/index.html", "{a}s.example.com/{n}", "{n}{a}.com/{b}", "{a}.example.org/en/12",
    "www.{a}-{b}.example.com/fr/3456/", "m.{a}.example.net/de/789.html",
]
ORDINARY_FORMS = [*FORMS, "www.{a}.gov.uk/{b}/{n}", "en.{a}.org/wiki/{b}"]

BUCKETS = 4096
NGRAM = 4


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled table: (address, label), label 1 for unwanted sites;
    under 2,000 rows, the only ones that the classifier is fitted on.

    Every word stands in every second address form, beside another word of
    its class.  Both classes share their forms, so that words decide."""
    ordinary = F.lit(ALLOWED_WORDS)

    def table(words: Sequence[str], forms: Sequence[str], label: float) -> DataFrame:
        word = spark.range(1).select(F.posexplode(F.lit(words)).alias("i", "a"))
        each = word.select("i", "a", F.posexplode(F.lit(forms)).alias("j", "form")).where("(i + j) % 2 = 0")
        other = F.get(F.lit(words), (F.col("i") * 7 + F.col("j") * 5 + 3) % len(words))
        plain = F.get(ordinary, (F.col("i") * 11 + F.col("j") * 17) % len(ALLOWED_WORDS))
        address = F.col("form")
        for mark, value in (("{a}", F.col("a")), ("{b}", other), ("{n}", plain)):
            address = F.replace(address, F.lit(mark), value)
        return each.select(address.alias("address"), F.lit(label).alias("label"))

    return table(BLOCKED_WORDS, FORMS, 1.0).unionByName(table(ALLOWED_WORDS, ORDINARY_FORMS, 0.0))


def ngram_buckets(address: Column) -> Column:
    """Distinct hash buckets of the address's character n-grams.  All digits
    count as 0, since numbers tell articles apart, not sites."""
    plain = F.translate(F.coalesce(address, F.lit("")), "123456789", "000000000")
    chars = F.split(F.concat(F.lit("^"), plain, F.lit("$$$")), "")
    return let(
        chars,
        lambda c: F.array_distinct(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(c) - NGRAM, F.lit(0))),
                lambda i: F.pmod(F.xxhash64(*[F.get(c, i + k) for k in range(NGRAM)]), F.lit(BUCKETS)).cast("int"),
            )
        ),
    )


@dataclass(frozen=True)
class UrlModel:
    weights: np.ndarray
    intercept: float

    def score(self, address: Column) -> Column:
        """Log-odds that an address is unwanted."""
        weights = F.lit(self.weights)
        add = lambda total, bucket: total + F.get(weights, bucket)
        return F.aggregate(ngram_buckets(address), F.lit(float(self.intercept)), add)


def train_url_model(labelled: DataFrame) -> UrlModel:
    """Fit on (address, label) rows; the table is small, so one task holds it.
    Both labels weigh the same in sum, whatever their numbers of rows."""
    present = lambda b: F.transform(
        F.sequence(F.lit(0), F.lit(BUCKETS - 1)), lambda i: F.array_contains(b, i).cast("double")
    )
    share = F.avg("label").over(Window.partitionBy())
    rows = labelled.coalesce(1).select(
        array_to_vector(let(ngram_buckets(F.col("address")), present)).alias("features"),
        "label",
        F.when(F.col("label") == 1, 1 / share).otherwise(1 / (1 - share)).alias("weight"),
    )
    trainer = LogisticRegression(maxIter=40, regParam=0.001, standardization=False, weightCol="weight")
    fitted = trainer.fit(rows.cache())
    rows.unpersist()
    return UrlModel(fitted.coefficients.toArray(), fitted.intercept)


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty without ``://``."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel) -> DataFrame:
    """Add host, path, rule and verdict ("allow" or "block") to rows with a
    ``url``.

    The longest fitting rule (host and path together) wins.  Without one
    the classifier decides; a null or malformed URL has an empty host and
    path, which it allows.  Repeated rows are judged alike; columns named
    like the added ones are replaced.
    """
    found = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    host, path = F.col("host"), F.col("path")
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    rule = F.coalesce(*[F.when(fits(r), F.lit(r.host + r.path)) for r in ordered], F.lit(None).cast("string"))
    ruled = F.coalesce(*[F.when(fits(r), F.lit(r.verdict)) for r in ordered], F.lit(None).cast("string"))
    unwanted = (host != "") & (model.score(F.concat(host, path)) > 0)
    judged = F.coalesce(ruled, F.when(unwanted, "block").otherwise("allow"))
    return found.withColumns({"rule": rule, "verdict": judged})


#: The site list of the page filter.
PAGE_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict for every page's URL, by the site list or the classifier."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    judged = filter_urls(pages, PAGE_RULES, train_url_model(labelled_urls(spark)))
    return judged.select("page_id", "host", "path", "rule", "verdict")
