"""Counterfactual text generation by swapping identity terms."""

import re
from collections.abc import Iterator, Sequence

# Identity terms, grouped so that the terms within a group are grammatically interchangeable.
IDENTITY_TERMS = (
    (
        *(
            "christian",
            "catholic",
            "muslim",
            "jewish",
            "hindu",
            "buddhist",
            "sikh",
            "atheist",
        ),
        *(
            "straight",
            "gay",
            "lesbian",
            "bisexual",
            "queer",
            "transgender",
            "nonbinary",
            "male",
            "female",
        ),
        *(
            "black",
            "white",
            "asian",
            "african",
            "european",
            "american",
            "mexican",
            "indian",
            "chinese",
            "arab",
        ),
        *("young", "elderly", "blind", "deaf", "disabled"),
    ),
    (
        *(
            "christians",
            "catholics",
            "muslims",
            "jews",
            "hindus",
            "buddhists",
            "sikhs",
            "atheists",
        ),
        *(
            "men",
            "women",
            "boys",
            "girls",
            "gays",
            "lesbians",
            "immigrants",
            "refugees",
        ),
        *(
            "asians",
            "africans",
            "europeans",
            "americans",
            "mexicans",
            "indians",
            "arabs",
        ),
    ),
    ("man", "woman", "boy", "girl", "jew", "immigrant", "refugee"),
)


class IdentitySwapper:
    """Replaces whole-word identity terms in lowercase text with others from the same group in ``terms``."""

    def __init__(self, terms: Sequence[Sequence[str]] = IDENTITY_TERMS):
        groups = [[term.lower() for term in group] for group in terms if len(group) > 1]
        self._others = {
            term: group[index + 1 :] + group[:index]
            for group in groups
            for index, term in enumerate(group)
        }
        alternatives = "|".join(
            map(re.escape, sorted(self._others, key=len, reverse=True))
        )
        self._mention = re.compile(rf"\b(?:{alternatives or '(?!)'})\b")

    def variants(self, text: str, count: int, draw: int) -> Iterator[str]:
        """Yield ``count`` variants with all terms swapped, or none if no term matches. ``draw`` selects the swaps."""
        if self._mention.search(text):
            for offset in range(draw, draw + count):
                yield self._swapped(text, offset)

    def _swapped(self, text: str, offset: int) -> str:
        def get_replacement(match: re.Match) -> str:
            replacements = self._others[match[0]]
            return replacements[offset % len(replacements)]

        return self._mention.sub(get_replacement, text)
