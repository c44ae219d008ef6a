"""Detect abusive clauses using a lexicon and five composed finite-state transducers.

The first two detect insults and threats and emit an ``ATTACK``. The next two suppress attacks that are negated or
occur in reported speech. The last adds a weight when a clause contains both a remaining attack and a target.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayline.llm.texts import ALPHANUMERIC, Words, byte_set, split_words
from stayline.llm.transducers import Arc, ArcTable, Transducer

# Transducer alphabet. SLIGHT marks words that are abusive only in some contexts. If a word maps to two symbols,
# the later one takes precedence.
SYMBOLS = (
    WORD,
    TARGET,
    INTENT,
    HARM,
    REPORT,
    NEGATION,
    QUOTE,
    PAUSE,
    END,
    SLIGHT,
    INSULT,
    ATTACK,
) = range(12)
ARC_WEIGHTS = ("insult", "slight", "threat", "negated", "reported", "aimed")
# Number of following tokens within the scope of an intent or negation word.
SCOPE_TOKENS = 3
# A term ending in this wildcard is a stem and matches any word with that prefix.
STEM_WILDCARD = "*"
STEM_LENGTHS = range(4, 9)

# Common words for each symbol in English, German, French and Spanish.
_WORD_LISTS = {
    TARGET: "you your yours yourself u he she him her they them du dich dir ihr euch tu toi vous te tú ti usted eres",
    INTENT: "will ll shall gonna going should must deserve deserves hope werde werden vais allons voy vamos",
    HARM: "kill murder hurt beat stab shoot strangle punch destroy die töten umbringen tuer frapper matar matarte",
    REPORT: "said says called calls calling wrote writes told claimed quoted sagte nannte dit traité dijo llamó",
    NEGATION: "not no never nobody neither nor hardly nicht kein keine nie pas jamais nunca",
    QUOTE: '"',
    PAUSE: ", : but aber mais pero",
    END: ". ! ? ;",
    SLIGHT: "stupid dumb fool ugly pathetic worthless useless disgusting trash garbage clown dumm stupide estúpido",
    INSULT: "idiot idiots moron morons imbecile cretin loser losers scum bastard trottel imbécile abruti idiota",
}
SEED_LEXICON = {"\n": END} | {
    word: symbol for symbol, words in _WORD_LISTS.items() for word in words.split()
}

_PUNCTUATION = byte_set(b'.!?;,:"\n')
_NORMALIZATION_RULES = {
    r"[“”„«»]": '"',
    r"n['’]t\b": " not",
    r"[^\x00-\x7F\p{L}\p{M}\p{N}]": " ",
}


def _insult_transition(state: None, symbol: int) -> Arc:
    if symbol in (INSULT, SLIGHT):
        return state, ATTACK, ("insult" if symbol == INSULT else "slight",)
    return state, symbol, ()


def _threat_transition(reach: int, symbol: int) -> Arc:
    if symbol == HARM and reach:
        return 0, ATTACK, ("threat",)
    return (
        SCOPE_TOKENS if symbol == INTENT else _decrement_scope(reach, symbol),
        symbol,
        (),
    )


def _negation_transition(reach: int, symbol: int) -> Arc:
    if symbol == ATTACK and reach:
        return reach, WORD, ("negated",)
    return (
        SCOPE_TOKENS if symbol == NEGATION else _decrement_scope(reach, symbol),
        symbol,
        (),
    )


def _reported_speech_transition(state: tuple[bool, bool], symbol: int) -> Arc:
    after_verb, in_quotes = state
    if symbol == ATTACK and (after_verb or in_quotes):
        return state, WORD, ("reported",)
    after_verb = symbol == REPORT or (after_verb and symbol not in (PAUSE, QUOTE))
    return (after_verb, in_quotes != (symbol == QUOTE)), symbol, ()


def _target_transition(state: tuple[bool, bool], symbol: int) -> Arc:
    next_state = state[0] or symbol == TARGET, state[1] or symbol == ATTACK
    return next_state, symbol, ("aimed",) if all(next_state) and not all(state) else ()


def _decrement_scope(reach: int, symbol: int) -> int:
    return 0 if symbol == PAUSE else max(reach - 1, 0)


def build_clause_transducer() -> ArcTable:
    """Compose and compile the transducer that processes a single clause."""
    stages = (
        Transducer(None, _insult_transition),
        Transducer(0, _threat_transition),
        Transducer(0, _negation_transition),
        Transducer((False, False), _reported_speech_transition),
        Transducer((False, False), _target_transition),
    )
    return reduce(Transducer.then, stages).compiled(len(SYMBOLS), ARC_WEIGHTS)


def tokens(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase words and clause punctuation."""
    texts = pc.utf8_lower(texts)
    for pattern, replacement in _NORMALIZATION_RULES.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return split_words(texts, ALPHANUMERIC, _PUNCTUATION)


def extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the words and their stems of each length, with null where a word is shorter than the stem length."""
    words, lengths = words.cast(pa.string()), pc.utf8_length(words)
    stems = {
        size: pc.utf8_replace_slice(words, size, 2**31 - 1, STEM_WILDCARD)
        for size in STEM_LENGTHS
    }
    return [
        words,
        *(
            pc.if_else(pc.greater_equal(lengths, size), stemmed, None)
            for size, stemmed in stems.items()
        ),
    ]


@dataclass(frozen=True)
class Grammar:
    """A lexicon that maps terms to symbols, paired with the clause transducer that consumes them."""

    known_terms: pa.Array
    symbols: np.ndarray
    machine: ArcTable

    @classmethod
    def of(cls, lexicon: Mapping[str, int]) -> "Grammar":
        """Build a grammar from a mapping of words and stems to symbols."""
        return cls(
            pa.array(list(lexicon), pa.string()),
            np.array([*lexicon.values(), WORD], np.int8),
            build_clause_transducer(),
        )

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the count of each arc weight for every clause with an insult or threat.

        Only clauses with an ``INSULT``, ``SLIGHT`` or ``HARM`` token can match, so the transducer skips the rest.
        """
        term_indices = (
            pc.index_in(terms, self.known_terms).fill_null(-1).to_numpy()
            for terms in extract_terms(words.vocabulary)
        )
        symbols = np.maximum.reduce(
            [self.symbols[indices] for indices in term_indices]
        )[words.ids]
        clause_offsets = np.union1d(words.bounds, np.flatnonzero(symbols == END) + 1)
        clauses = np.unique(
            clause_offsets.searchsorted(
                np.flatnonzero(np.isin(symbols, (INSULT, SLIGHT, HARM))), "right"
            )
            - 1
        )
        path_counts = [
            self.machine.path_counts(
                symbols[clause_offsets[clause] : clause_offsets[clause + 1]]
            )
            for clause in clauses
        ]
        counts = np.array(path_counts, np.int64).reshape(-1, len(ARC_WEIGHTS))
        matched = counts.any(axis=1)
        return (
            words.bounds.searchsorted(clause_offsets[clauses[matched]], "right") - 1,
            counts[matched],
        )
