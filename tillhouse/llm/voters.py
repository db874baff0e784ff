"""Lexicon and regex voters (labelling functions) for toxicity, plus classifier features from the same text scan."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import lengths_to_run_ids
from tillhouse.llm.lexicons import normalise_texts, iter_terms
from tillhouse.llm.linear import SparseRows
from tillhouse.llm.words import ALPHANUMERIC, split_words

# Common abusive terms in English, by category. A trailing * matches any suffix.
SEED_LEXICONS = {
    "insults": "clown cretin* dimwit* dumb fool halfwit* idiot* imbecil* jerk loser losers moron* stupid*".split(),
    "contempt": "despicable disgusting hideous loathsome pathetic repulsive revolting useless vile worthless".split(),
    "dehumanising": "cockroaches degenerates filth garbage parasites scum scumbag* subhuman* trash vermin".split(),
    "profanity": "arsehole* asshole* bastard* bitch* bullshit* cunt* dickhead* fuck* shit shitty twat* wanker*".split(),
}

# RE2 patterns for toxic phrases, matched against lower-case text.
SEED_PATTERNS = {
    "name_calling": r"\b(you|u)( are|.re| r)?( such| so| just)?( an?)? (idiot|moron|loser|fool|stupid|dumb|ugly)",
    "threat": r"\b(i|we)( will|.ll| am going to|.m gonna) (kill|hurt|beat|destroy|shoot|stab) (you|u|them)\b",
    "death_wish": r"\b(kill yourself|go die|drop dead|hope you die|rot in hell|should all die)\b",
    "dismissal": r"\b(shut up|shut your (mouth|face)|nobody (likes|wants) you|go to hell|piece of (crap|shit))\b",
    "masked_profanity": r"\b(f[*#@$]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|1d10t|id10t|st[*0]pid)",
}

# Hits-per-word thresholds. Each lexicon has three voters: two or more hits, two or more hits that reach _DENSE, and
# any hits that exceed _DOMINANT. A single hit in a long text is usually noise or a quotation, so all three abstain.
_DENSE, _DOMINANT = 0.004, 0.05


class VoterMatches(NamedTuple):
    """Matches in a batch of texts. ``texts`` and ``terms`` hold the text index and term index of each occurrence."""

    n_words: np.ndarray
    by_lexicon: np.ndarray
    by_pattern: np.ndarray
    texts: np.ndarray
    terms: np.ndarray


class VoterEnsemble:
    """An ensemble of lexicon and regex voters. The union of all lexicons is added as a lexicon named ``any``."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], patterns: Mapping[str, str]
    ):
        self.terms = sorted({term for terms in lexicons.values() for term in terms})
        self.lexicons = {**lexicons, "any": self.terms}
        self.patterns = dict(patterns)
        # Lexicon membership matrix: one row per term, plus a final row for words that are in no lexicon.
        term_sets = [set(terms) for terms in self.lexicons.values()]
        self._listed = np.array(
            [[term in terms for terms in term_sets] for term in [*self.terms, None]]
        )

    def names(self) -> list[str]:
        """Return the voter names in the column order of ``votes``."""
        lexicon_voters = [
            f"{name}_{rule}"
            for rule in ("twice", "dense", "dominant")
            for name in self.lexicons
        ]
        return [*lexicon_voters, *self.patterns, "nothing_found", "hardly_anything"]

    def read(self, texts: pa.Array) -> VoterMatches:
        texts = normalise_texts(texts)
        words = split_words(texts, ALPHANUMERIC)
        known_terms = pa.array(self.terms, pa.string())
        term_lookup = np.stack(
            [
                pc.index_in(terms, known_terms).fill_null(-1)
                for terms in iter_terms(words.vocabulary)
            ],
            axis=1,
        )
        is_hit = (term_lookup >= 0).any(axis=1)[words.codes]
        text_idx = lengths_to_run_ids(words.counts)[is_hit]
        term_idx = term_lookup[words.codes[is_hit]]

        by_lexicon = np.zeros((len(texts), len(self.lexicons)), np.int64)
        np.add.at(by_lexicon, text_idx, self._listed[term_idx].any(axis=1))
        pattern_masks = [
            np.asarray(pc.match_substring_regex(texts, pattern))
            for pattern in self.patterns.values()
        ]
        by_pattern = (
            np.array(pattern_masks, bool).reshape(len(pattern_masks), len(texts)).T
        )
        hit_idx, col_idx = np.nonzero(term_idx >= 0)
        return VoterMatches(
            words.counts,
            by_lexicon,
            by_pattern,
            text_idx[hit_idx],
            term_idx[hit_idx, col_idx],
        )

    def votes(self, hits: VoterMatches) -> np.ndarray:
        """Return a matrix with a row per text and a column per voter: 1 for toxic, -1 for clean, 0 to abstain."""
        has_two_hits = hits.by_lexicon >= 2
        is_dense = has_two_hits & (hits.by_lexicon >= _DENSE * hits.n_words[:, None])
        toxic_votes = np.hstack(
            [
                has_two_hits,
                is_dense,
                hits.by_lexicon > _DOMINANT * hits.n_words[:, None],
                hits.by_pattern,
            ]
        )
        no_pattern = ~hits.by_pattern.any(axis=1)
        clean_votes = np.stack(
            [no_pattern & (hits.by_lexicon[:, -1] == 0), no_pattern & ~is_dense[:, -1]],
            axis=1,
        )
        return np.hstack([toxic_votes.astype(np.int8), -clean_votes.astype(np.int8)])

    def feature_count(self) -> int:
        return 1 + 2 * len(self.lexicons) + len(self.patterns) + len(self.terms)

    def features(self, hits: VoterMatches) -> SparseRows:
        """Build sparse features: an intercept, hit count and density per lexicon, pattern flags, and term densities."""
        length_norm = 100 / np.maximum(hits.n_words, 100)
        density = np.sqrt(hits.by_lexicon * length_norm[:, None])
        summary = np.hstack(
            [
                np.ones((len(density), 1)),
                np.log1p(hits.by_lexicon),
                density,
                hits.by_pattern,
            ]
        )
        row_idx, feature_idx = np.nonzero(summary)
        pair_keys, counts = np.unique(hits.texts << 32 | hits.terms, return_counts=True)
        text_idx = pair_keys >> 32
        term_idx = pair_keys & 0xFFFFFFFF
        return SparseRows(
            np.concatenate([row_idx, text_idx]),
            np.concatenate([feature_idx, summary.shape[1] + term_idx]),
            np.concatenate(
                [summary[row_idx, feature_idx], np.sqrt(counts * length_norm[text_idx])]
            ),
            (len(summary), self.feature_count()),
        )
