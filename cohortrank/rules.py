"""Rule set: subjects, streams, labels and grade boundaries.

The defaults describe the national A-level style examination the library was
built for.  Everything downstream reads these values, so adding a subject or a
stream changes configuration only.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Subject:
    name: str
    label: str
    slot: int
    # Minimum totals for grades A, B, C, S and W, in that order.
    minimums: tuple[float, float, float, float, float]


@dataclass(frozen=True)
class Stream:
    name: str
    # Subject name per slot 1..3, None for an unused slot.
    slots: tuple[str | None, str | None, str | None]
    final: bool = True
    ranked: bool = False


# Subject labels, slots and minimum marks for A/B/C/S/W.
DEFAULT_SUBJECTS = (
    Subject("bio", "Biology", 1, (67, 57, 45, 30, 0)),
    Subject("maths", "Combined Mathematics", 1, (68, 57, 47, 32, 0)),
    Subject("physics", "Physics", 2, (68, 56, 45, 28, 0)),
    Subject("chemistry", "Chemistry", 3, (65, 54, 40, 28, 0)),
    Subject("ict", "ICT", 3, (65, 55, 45, 36, 0)),
)

# Streams (subject combinations) with the subject sat in each slot.
# "Other" sits ICT with its cohort but receives no final result.
DEFAULT_STREAMS = (
    Stream("MATHS", ("maths", "physics", "chemistry"), ranked=True),
    Stream("BIO", ("bio", "physics", "chemistry"), ranked=True),
    Stream("ICT (MATHS)", ("maths", "physics", "ict"), ranked=True),
    Stream("BIO_PHYSICS_ICT", ("bio", "physics", "ict")),
    Stream("Agri (BIO)", ("bio", None, "chemistry")),
    Stream("BIO_CHEMISTRY_ICT", ("bio", None, "chemistry")),
    Stream("ICT ONLY", (None, None, "ict")),
    Stream("Other", (None, None, "ict"), final=False),
)

GRADES = ("A", "B", "C", "S", "W")
ABSENT = "AB"

# Cumulative percentile quotas of the curve for A, B, C and S (W takes the rest).
DEFAULT_CURVE_QUOTAS = (5.5, 10.0, 22.0, 32.0)


@dataclass(frozen=True)
class Rules:
    subjects: tuple[Subject, ...] = DEFAULT_SUBJECTS
    streams: tuple[Stream, ...] = DEFAULT_STREAMS
    curve_quotas: tuple[float, ...] = DEFAULT_CURVE_QUOTAS
    parts: tuple[str, str] = ("part1", "part2")
    media_counted: tuple[str, ...] = ("english", "tamil")

    def subject(self, name: str) -> Subject:
        for s in self.subjects:
            if s.name == name:
                return s
        raise KeyError(name)

    @property
    def subject_names(self) -> list[str]:
        return [s.name for s in self.subjects]

    @property
    def final_streams(self) -> list[str]:
        return [s.name for s in self.streams if s.final]

    @property
    def ranked_streams(self) -> list[str]:
        return [s.name for s in self.streams if s.ranked]

    def cohort_streams(self, subject: str) -> list[str]:
        slot = self.subject(subject).slot
        return [st.name for st in self.streams if st.slots[slot - 1] == subject]

    def cumulative_quotas(self) -> list[float]:
        out, acc = [], 0.0
        for q in self.curve_quotas:
            acc += q
            out.append(acc)
        return out


DEFAULT_RULES = Rules()
