"""Judging URLs: rules for hosts and paths first, then a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of hosts and paths that training data does without. One of them rejects a page.
STRICT_WORDS = """
    adultfriend adultvideo blackjack blowjob bookie bukkake camgirl camsex casino cialis creampie cumshot deepthroat
    escort fetish gangbang hardcore hentai hookup incest keygen kamagra levitra livecam livesex masturbation milf
    nsfw nude nudist onlyfans orgy payday phentermine porn porno pornhub pornstar roulette sex sexcam sexchat sexshop
    sexy shemale slut spam sportsbook striptease swinger tramadol upskirt valium viagra voyeur warez webcamsex
    whore xanax xxx xxxvideo
""".split()
# Words that harmless addresses have too, by weight. Different ones count together, up to ENOUGH.
SOFT_WORDS = {
    1.5: """
        adult baccarat bingo cams cracked crypto dating erotic forex gambling jackpot keno loan lottery pharmacy pills poker
        replica singles slots steroid torrent wager
    """.split(),
    1.0: """
        ads affiliate amateur babe bet bonus cash cheap click clickbank coupon crack credit deal diet discount doorway
        download earn free gift hot incredible income insurance investment lend luxury medication miracle money mortgage naked
        outlet popup prescription prize profit promo rebate refinance reward rich serial sponsor spin spins supplement sweepstake
        teen track traffic trial unlimited unlock vip weightloss wholesale win winner
    """.split(),
}
ENOUGH = 2.0


def with_plurals(words: Iterable[str]) -> dict[str, str]:
    """Each word and its plural, with the word that they count as."""
    return {form: word for word in words for form in (word, word + ("es" if word.endswith(("s", "x", "sh", "ch")) else "s"))}


STRICT = with_plurals(STRICT_WORDS)
SOFT = {form: (word, weight) for weight, words in SOFT_WORDS.items() for form, word in with_plurals(words).items()}


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: str, path: str, rules: dict[tuple[str, str], str], lengths: Iterable[int]) -> str | None:
    """The longest rule (host and path, as one string) for the host or a domain above it and the start of the path."""
    best, domain = None, host
    while domain:
        for n in lengths:
            if n <= len(path) and (domain, path[:n]) in rules and (best is None or len(domain) + n > len(best)):
                best = domain + path[:n]
        domain = domain.partition(".")[2]
    return best


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    strict: Iterable[str] = STRICT,
    soft: Mapping[str, tuple[str, float]] = SOFT,
    enough: float = ENOUGH,
) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to each ``page_id, url``.

    ``rules`` maps a host and path (``example.org/en/``) to its verdict; the longest that fits decides.
    Without one, a host and path with a ``strict`` word is blocked, or with different ``soft`` words whose
    weights reach ``enough``. ``soft`` maps each form to the word that it counts as and its weight. Words stand
    between characters other than letters, in any case, percent-encoded or not. A null url, or one without
    ``://``, has an empty host and path and is allowed. Repeated rows are judged one by one; an empty table gives none.
    """
    parted = {(r[: r.index("/")], r[r.index("/") :]): verdict for r, verdict in rules.items()}
    lengths = sorted({len(p) for _, p in parted})
    words = dict(soft) | {word: (word, enough) for word in strict}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        terms = ahocorasick.Automaton()
        for form, (word, weight) in words.items():
            terms.add_word(form, (len(form), word, weight))
        terms.make_automaton()

        def blocked(address: str) -> bool:
            address, met = unquote(address).lower(), {}
            for end, (length, word, weight) in terms.iter(address):
                start = end - length + 1
                if (start and address[start - 1].isalpha()) or address[end + 1 : end + 2].isalpha():
                    continue
                met[word] = weight
                if sum(met.values()) >= enough:
                    return True
            return False

        for batch in batches:
            found, verdicts = [], []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True):
                rule = longest_rule(host, path, parted, lengths)
                found.append(rule)
                verdicts.append(rules[rule] if rule else "block" if words and blocked(host + path) else "allow")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(verdicts, pa.string())], [*batch.schema.names, "rule", "verdict"]
            )

    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    id_type = pages.schema["page_id"].dataType.simpleString()
    return urls.mapInArrow(judge, f"page_id {id_type}, host string, path string, rule string, verdict string")
