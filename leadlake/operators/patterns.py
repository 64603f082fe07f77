"""Rule-based classification of free text against a small table of LIKE patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rule_conditions(lowered: Column, rules: list[tuple[int, str, str]]) -> list[tuple[int, str, Column]]:
    return [(int(rid), label, F.coalesce(lowered.like(pattern), F.lit(False))) for rid, pattern, label in sorted(rules)]


def _match(rid: int, label: str) -> Column:
    return F.struct(F.lit(rid).cast("int").alias("rule_id"), F.lit(label).alias("rule_label"))


def classify_by_patterns(df: DataFrame, text_col: str, rules: list[tuple[int, str, str]],
                         id_col: str = "id_acao", label_col: str = "descricao_acao",
                         default_id: int = 0, default_label: str = "Outros",
                         first_match: bool = False, keep_unmatched: bool = True) -> DataFrame:
    """Classify ``text_col`` against LIKE rules over its lower-cased text.

    Every matching rule gives one output row (a row matching two rules appears twice). With
    ``first_match`` only the lowest-numbered rule is kept, so rows are never duplicated. A row matching
    nothing, or with NULL text, gives one row with the default id and label; without ``keep_unmatched`` it
    is left out before rows are expanded.

    Each rule is one native test evaluated once per row in a projection; the rows are then expanded with
    a plain ``posexplode`` and filtered, so the whole classification stays in whole-stage codegen with
    no join against the rule table.
    """
    lowered = F.lower(F.col(text_col))
    if not keep_unmatched:
        # As a generated column the text is lowered once a row; else the filter would lower it anew for every rule.
        df, lowered = df.select("*", F.explode(F.array(lowered)).alias("_lowered")), F.col("_lowered")
    conds = _rule_conditions(lowered, rules)
    names = [f"_r{i}" for i in range(len(conds))]
    flagged = df.select("*", *[c.alias(n) for (_, _, c), n in zip(conds, names)])
    if not keep_unmatched:
        flagged = flagged.where(" OR ".join(names) or "false")
    if first_match or not conds:
        chosen_id, chosen_label = F.lit(default_id), F.lit(default_label)
        for (rid, label, _), n in reversed(list(zip(conds, names))):
            chosen_id = F.when(F.col(n), F.lit(rid)).otherwise(chosen_id)
            chosen_label = F.when(F.col(n), F.lit(label)).otherwise(chosen_label)
        return flagged.withColumns({id_col: chosen_id.cast("int"), label_col: chosen_label}).drop(*names, "_lowered")
    n_matches = sum((F.col(n).cast("int") for n in names), F.lit(0))
    slots = F.array(*[F.when(F.col(n), _match(rid, label)) for (rid, label, _), n in zip(conds, names)])
    exploded = flagged.select("*", n_matches.alias("_n"), F.posexplode(slots).alias("_pos", "_match"))
    kept = exploded.where(F.col("_match").isNotNull() | ((F.col("_n") == 0) & (F.col("_pos") == 0)))
    return kept.withColumns({
        id_col: F.coalesce(F.col("_match.rule_id"), F.lit(default_id)).cast("int"),
        label_col: F.coalesce(F.col("_match.rule_label"), F.lit(default_label)),
    }).drop(*names, "_lowered", "_n", "_pos", "_match")


def matches_rule(text: Column, rules: list[tuple[int, str, str]], rule_id: int) -> Column:
    """Whether ``text`` matches a rule with the id; false for NULL."""
    found = F.lit(False)
    for rid, _, condition in _rule_conditions(F.lower(text), rules):
        if rid == rule_id:
            found = found | condition
    return found
