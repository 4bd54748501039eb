"""Lexicon for the abuse grammar: built-in words plus insults learned from labelled data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.abuse_grammar import Symbol
from meterhouse.sources.scratch import Store

NEWLINE_MARKER = "¶"

# Common words in each class, one line each for English, German, French and Spanish.
WORD_CLASSES = {
    Symbol.INSULT: """idiot idiots moron morons imbecile stupid dumbass asshole bastard scumbag jerk
        idioten dummkopf trottel arschloch vollidiot
        abruti connard crétin imbécile salaud
        idiota imbécil estúpido estúpida gilipollas""",
    Symbol.VIOLENCE: """kill murder stab shoot strangle hurt beat punch destroy
        töten umbringen erschießen verprügeln
        tuer frapper égorger buter
        matar matarte golpear apuñalar""",
    Symbol.INTENT: """will i'll we'll gonna going shall should want wanna hope
        werde werden sollte
        vais allons veux
        voy vamos quiero""",
    Symbol.TARGET: """you your you're yours yourself he's she's they're him her them
        du dich dir dein deine euch
        tu te toi vous ton
        usted ustedes eres tú""",
    Symbol.NEGATION: """not never no nobody isn't aren't wasn't don't doesn't didn't won't wouldn't
        nicht nie niemals kein keine
        pas jamais aucun
        nunca jamás ningún""",
    Symbol.REPORT: """said says wrote writes called calls claimed shouted yelled quoted threatened
        sagte schrieb nannte
        dit écrit traité
        dijo escribió llamó""",
    Symbol.PAUSE: ", ; : ( ) — but aber mais pero",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.SENTENCE_END: ". ! ? … 。",
    Symbol.LINE_END: NEWLINE_MARKER,
}

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:'\p{L}+)?"

# A lexicon entry ending in the wildcard matches any word with that prefix.
WILDCARD = "*"
STEM_LENGTHS = range(3, 9)

MIN_TOXIC_DOCUMENTS = 3
MIN_CONTEXTS = 8
MIN_ODDS_RATIO = 20
MAX_LEARNED_ENTRIES = 100_000


def built_in_lexicon() -> dict[str, int]:
    """Map each built-in word and punctuation mark to its symbol class."""
    return {
        word: int(symbol)
        for symbol, words in WORD_CLASSES.items()
        for word in words.split()
    }


def learn_insults(examples: DataFrame, store: Store) -> list[str]:
    """Return the words and stems in ``text`` that are strongly associated with the ``toxic`` label.

    Duplicates of one toxic document would inflate the odds of all its rare words. To prevent this,
    an entry must occur in several distinct contexts (pairs of neighbouring words), and its toxic
    document count is capped at its context count.
    """
    toxic_total, total = examples.agg(F.count_if("toxic"), F.count("*")).first()
    if not 0 < toxic_total < total:
        return []
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    tokenised = examples.select("toxic", words.alias("words"))
    min_odds = MIN_ODDS_RATIO * toxic_total / (total - toxic_total)

    def meets_toxicity_thresholds(toxic_count: Column) -> Column:
        odds = toxic_count / (F.col("in_clean") + 0.5)
        return (toxic_count >= MIN_TOXIC_DOCUMENTS) & (odds >= min_odds)

    entries = F.array_distinct(
        F.flatten(F.transform(F.array_distinct("words"), _candidate_entries))
    )
    candidates = store(
        tokenised.select("toxic", F.explode(entries).alias("entry"))
        .groupBy("entry")
        .agg(
            F.count_if("toxic").alias("in_toxic"),
            F.count_if(~F.col("toxic")).alias("in_clean"),
        )
        .filter(meets_toxicity_thresholds(F.col("in_toxic")))
    )
    context_hash = F.expr(
        "xxhash64(get(words, place - 1), get(words, place + 1)) AS neighbours"
    )
    context_counts = (
        tokenised.filter("toxic")
        .select("words", F.posexplode_outer("words").alias("place", "word"))
        .select(
            context_hash, F.explode(_candidate_entries(F.col("word"))).alias("entry")
        )
        .join(candidates, "entry")
        .groupBy(candidates.columns)
        .agg(F.count_distinct("neighbours").alias("contexts"))
    )
    is_eligible = (F.col("contexts") >= MIN_CONTEXTS) & meets_toxicity_thresholds(
        F.least("in_toxic", "contexts")
    )
    top_entries = (
        context_counts.filter(is_eligible)
        .orderBy(F.desc("contexts"), "entry")
        .limit(MAX_LEARNED_ENTRIES)
    )
    return [row.entry for row in top_entries.collect()]


def _candidate_entries(word: Column) -> Column:
    """Return the lexicon entries that would match a word: the word itself and its wildcard stems."""
    stems = [
        F.when(
            F.length(word) >= length,
            F.concat(F.substring(word, 1, length), F.lit(WILDCARD)),
        )
        for length in STEM_LENGTHS
    ]
    return F.array(word, *[F.coalesce(stem, word) for stem in stems])
