"""Funnel passages of CRM leads, built from the classified activity log.

A passage opens with an entry action (won at auction, entered by a user, not won at auction) and is
closed by a later exit action (lost, won, disputed).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.constants import BUSINESS, Business
from leadlake.operators.ordered import SLICE, in_slices
from leadlake.operators.patterns import classify_by_patterns
from leadlake.session import materialize

PASSAGE_COLUMNS = ["id_crm_cliente", "acao_entrada", "data_entrada", "data_saida", "ordem_passagem", "status",
                   "chave_unica"]

OPEN_STATUS = "Aberto"

# Leads with more actions than this are cut into slices; the others are each worked on in one go.
LONG_LEAD = 1000


def _exit_label(rule: Column, rules: Business) -> Column:
    label = None
    for rid, text in rules.exit_labels:
        label = F.when(rule == rid, F.lit(text)) if label is None else label.when(rule == rid, F.lit(text))
    return label


def funnel_actions(log: DataFrame, action_rules: list[tuple[int, str, str]], rules: Business = BUSINESS) -> DataFrame:
    """The dated entry and exit actions of the raw log, ready for the passage plans.

    Only the funnel's rules are tested and only small (lead, log id, time, rule, label) tuples are kept,
    so the free text never reaches a shuffle. Repeated rows give identical tuples and are dropped with a
    map-side partial aggregation first, so even a row copied many times is reduced before it moves.
    """
    return dated_actions(log, action_rules, rules).dropDuplicates()


def dated_actions(log: DataFrame, action_rules: list[tuple[int, str, str]], rules: Business = BUSINESS) -> DataFrame:
    """The same actions with repeated rows still in them; also of a stream."""
    wanted = set(rules.entry_actions) | {rid for rid, _ in rules.exit_labels}
    funnel_rules = [r for r in action_rules if r[0] in wanted]
    dated = log.where(F.col("data").isNotNull()).select("id", "id_cliente", "data", "acao")
    classified = classify_by_patterns(dated, "acao", funnel_rules, keep_unmatched=False)
    return classified.where(F.col("id_acao").isin(*wanted)).select(
        F.col("id_cliente").alias("id_crm_cliente"), "id", "data", "id_acao", "descricao_acao")


def funnel_entries(classified: DataFrame, rules: Business = BUSINESS) -> DataFrame:
    """Dated entry actions: (lead, time, log id, rule, entry label)."""
    return classified.where(F.col("id_acao").isin(*rules.entry_actions) & F.col("data").isNotNull()).select(
        "id_crm_cliente",
        F.col("data").alias("e_data"), F.col("id").alias("e_id"), F.col("id_acao").alias("e_rule"),
        F.col("descricao_acao").alias("acao_entrada"),
    )


def funnel_exits(classified: DataFrame, rules: Business = BUSINESS) -> DataFrame:
    """Dated exit actions: (lead, time, log id, rule, outcome label)."""
    exit_ids = [rid for rid, _ in rules.exit_labels]
    return classified.where(F.col("id_acao").isin(*exit_ids) & F.col("data").isNotNull()).select(
        F.col("id_crm_cliente").alias("x_lead"),
        F.col("data").alias("x_data"), F.col("id").alias("x_id"), F.col("id_acao").alias("x_rule"),
        _exit_label(F.col("id_acao"), rules).alias("x_label"),
    )


def _passage_key(lead: Column, ordinal: Column, sep: str = "") -> Column:
    """The text key: lead id and ordinal, joined by ``sep``. With no separator keys can collide
    (lead 1 ordinal 11 and lead 11 ordinal 1 both give '111'), so upserts key on the two columns."""
    return F.concat(lead.cast("string"), F.lit(sep), ordinal.cast("string"))


def _action_stream(classified: DataFrame, rules: Business) -> DataFrame:
    """Entries (kind 0) and exits (kind 1) of each lead as one stream with its label.

    An exit without a lead closes nothing; entries without a lead still get their own numbering.
    """
    exit_ids = [rid for rid, _ in rules.exit_labels]
    actions = classified.where(F.col("data").isNotNull() & F.col("id_acao").isin(*rules.entry_actions, *exit_ids))
    is_entry_rule = F.col("id_acao").isin(*rules.entry_actions)
    return actions.where(is_entry_rule | F.col("id_crm_cliente").isNotNull()).select(
        "id_crm_cliente", F.col("data").alias("t"), F.when(is_entry_rule, 0).otherwise(1).alias("kind"),
        F.col("id").alias("eid"), F.col("id_acao").alias("rule"),
        F.when(is_entry_rule, F.col("descricao_acao")).otherwise(_exit_label(F.col("id_acao"), rules)).alias("label"))


def _by_length(stream: DataFrame, slices: int | None, short_plan: Callable[[DataFrame], DataFrame],
               long_plan: Callable[[DataFrame, int | None], DataFrame]) -> DataFrame:
    """``short_plan`` of the short leads' actions and ``long_plan`` of the long ones'. With ``slices`` all leads are long."""
    if slices is not None:
        return long_plan(stream, slices)
    stream = materialize(stream)
    lengths = stream.groupBy(F.col("id_crm_cliente").alias("_long")).count()
    long = materialize(lengths.where(F.col("count") > LONG_LEAD).select("_long"))
    if long.isEmpty():
        return short_plan(stream)
    # There is at most one long lead for every LONG_LEAD actions, so their ids can go to every task.
    is_long = F.col("id_crm_cliente").eqNullSafe(F.col("_long"))
    return short_plan(stream.join(F.broadcast(long), is_long, "left_anti")).unionByName(
        long_plan(stream.join(F.broadcast(long), is_long, "left_semi"), None))


def _newest_first() -> list[Column]:
    return [F.col("t").desc(), F.col("kind").asc(), F.col("eid").desc(), F.col("rule").desc()]


def _exit_struct() -> Column:
    return F.struct("t", "eid", "rule", "label")


def _annotate_within(rows: DataFrame, *by: str) -> DataFrame:
    """``rows`` with aggregates over the later actions among those that are equal in ``by``, in columns named ``l_``."""
    local = Window.partitionBy(*by).orderBy(*_newest_first())
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_entry, is_exit = F.col("kind") == 0, F.col("kind") == 1
    l1 = rows.select(
        "*",
        F.coalesce(F.sum(is_exit.cast("int")).over(before), F.lit(0)).alias("l_n_after"),
        F.last(F.when(is_exit, _exit_struct()), ignorenulls=True).over(before).alias("l_first_exit"),
        F.min(F.when(is_exit, F.col("label"))).over(before).alias("l_label_after"),
        F.min(F.when(is_exit, F.col("label"))).over(upto).alias("l_suf_label"),
        F.sum(is_exit.cast("int")).over(upto).alias("l_exits_from_end"),
        F.sum(is_entry.cast("int")).over(upto).alias("l_entries_from_end"),
    )
    entry_local = F.struct(F.col("t").alias("t"), F.col("l_first_exit").alias("first_exit"),
                           F.col("l_label_after").alias("label_after"))
    return l1.select(
        "*",
        F.last(F.when(is_entry, entry_local), ignorenulls=True).over(before).alias("l_next_entry"),
        F.sum(F.when(is_entry, F.col("l_n_after"))).over(upto).alias("l_sum_n"),
        F.sum(F.when(is_entry & (F.col("l_n_after") == 0), 1)).over(upto).alias("l_zero"),
    )


def _annotate_short(stream: DataFrame) -> DataFrame:
    """The columns of :func:`_annotate` for leads that each fit in one task: one shuffle and one sort by lead."""
    key = "id_crm_cliente"
    lead = Window.partitionBy(key)
    pairs = F.coalesce("l_sum_n", F.lit(0)) + F.coalesce("l_zero", F.lit(0))
    return _annotate_within(stream, key).select(
        key, "t", "kind", "eid", "rule", "label", F.col("l_n_after").alias("n_after"),
        F.col("l_first_exit").alias("first_exit"), F.col("l_label_after").alias("label_after"),
        F.col("l_suf_label").alias("suf_label"), F.col("l_exits_from_end").alias("exits_from_end"),
        F.col("l_entries_from_end").alias("entries_from_end"),
        F.max("l_exits_from_end").over(lead).alias("n_exits"), F.max("l_entries_from_end").over(lead).alias("n_entries"),
        F.col("l_next_entry").alias("next_entry"), (F.max(pairs).over(lead) - pairs).alias("pairs_before"))


def _annotate(stream: DataFrame, slices: int | None) -> DataFrame:
    """Annotate a newest-first stream of entries (kind 0) and exits (kind 1) with, per row, aggregates
    over all rows before it in its lead (the later actions) and lead totals.

    This is a two-level scan so that no lead has to fit in one task: the stream is cut along its order into
    slices of equal size and processed in windows per (lead, slice), each of these is summarised in one
    small row, a per-lead window over the summaries gives each slice the carry of all later actions, and
    the carries are joined back.

    Columns added: ``n_after`` (exits after), ``first_exit`` (earliest later exit as (t, eid, rule,
    label)), ``label_after`` (least later exit label), ``suf_label`` (least label from this exit on),
    ``exits_from_end``, ``entries_from_end`` (counts up to and including this row, newest first),
    ``n_exits``, ``n_entries``, ``next_entry`` (next entry in time order with its ``first_exit`` and
    ``label_after``) and ``pairs_before`` (pairwise passages of earlier entries).
    """
    key = "id_crm_cliente"
    rows = in_slices(stream, [F.col(key), *_newest_first()], slices).withColumnRenamed(SLICE, "_b")
    is_entry, is_exit = F.col("kind") == 0, F.col("kind") == 1
    local = _annotate_within(rows, key, "_b")
    # One summary row per (lead, slice).
    summary = local.groupBy(key, "_b").agg(
        F.sum(is_exit.cast("int")).alias("g_exits"), F.sum(is_entry.cast("int")).alias("g_entries"),
        F.min(F.when(is_exit, _exit_struct())).alias("g_min_exit"), F.min(F.when(is_exit, F.col("label"))).alias("g_min_label"),
        F.min(F.when(is_entry, F.struct(F.col("t").alias("t"), F.col("eid").alias("eid"), F.col("rule").alias("rule"),
                                        F.col("l_first_exit").alias("first_exit"),
                                        F.col("l_label_after").alias("label_after")))).alias("g_earliest"),
        F.coalesce(F.sum(F.when(is_entry, F.col("l_n_after"))), F.lit(0)).alias("g_sum_n"),
        F.coalesce(F.sum(F.when(is_entry & (F.col("l_n_after") == 0), 1)), F.lit(0)).alias("g_zero"),
    )
    per_lead = Window.partitionBy(key).orderBy("_b")
    later = per_lead.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = per_lead.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    c1 = summary.select(
        "*",
        F.coalesce(F.sum("g_exits").over(later), F.lit(0)).alias("c_exits_later"),
        F.coalesce(F.sum("g_entries").over(later), F.lit(0)).alias("c_entries_later"),
        F.min("g_min_exit").over(later).alias("c_first_exit"),
        F.min("g_min_label").over(later).alias("c_label_later"),
        F.sum("g_exits").over(all_slices).alias("n_exits"),
        F.sum("g_entries").over(all_slices).alias("n_entries"),
    )
    carry = F.col("c_exits_later")
    slice_pairs = F.col("g_sum_n") + F.col("g_entries") * carry + F.when(carry == 0, F.col("g_zero")).otherwise(0)
    earliest_global = F.when(F.col("g_earliest").isNotNull(), F.struct(
        F.col("g_earliest.t").alias("t"),
        F.coalesce(F.col("g_earliest.first_exit"), F.col("c_first_exit")).alias("first_exit"),
        F.least(F.col("g_earliest.label_after"), F.col("c_label_later")).alias("label_after")))
    c2 = c1.select("*", slice_pairs.alias("g_pairs"), earliest_global.alias("_earliest_global"))
    c3 = c2.select(
        key, "_b", "c_exits_later", "c_entries_later", "c_first_exit", "c_label_later", "n_exits", "n_entries",
        F.last("_earliest_global", ignorenulls=True).over(later).alias("c_next_entry"),
        F.coalesce(F.sum("g_pairs").over(later), F.lit(0)).alias("c_pairs_later"),
        F.sum("g_pairs").over(all_slices).alias("c_pairs_total"),
    ).withColumnRenamed(key, "_c_lead").withColumnRenamed("_b", "_c_b")
    joined = local.join(c3, local[key].eqNullSafe(c3["_c_lead"]) & (local["_b"] == c3["_c_b"]), "inner")
    carry = F.col("c_exits_later")
    local_next = F.when(F.col("l_next_entry").isNotNull(), F.struct(
        F.col("l_next_entry.t").alias("t"),
        F.coalesce(F.col("l_next_entry.first_exit"), F.col("c_first_exit")).alias("first_exit"),
        F.least(F.col("l_next_entry.label_after"), F.col("c_label_later")).alias("label_after")))
    running_pairs = (F.coalesce(F.col("l_sum_n"), F.lit(0)) + F.col("l_entries_from_end") * carry
                     + F.when(carry == 0, F.coalesce(F.col("l_zero"), F.lit(0))).otherwise(0))
    return joined.select(
        key, "t", "kind", "eid", "rule", "label",
        (F.col("l_n_after") + carry).alias("n_after"),
        F.coalesce(F.col("l_first_exit"), F.col("c_first_exit")).alias("first_exit"),
        F.least(F.col("l_label_after"), F.col("c_label_later")).alias("label_after"),
        F.least(F.col("l_suf_label"), F.col("c_label_later")).alias("suf_label"),
        (F.coalesce(F.col("l_exits_from_end"), F.lit(0)) + carry).alias("exits_from_end"),
        (F.coalesce(F.col("l_entries_from_end"), F.lit(0)) + F.col("c_entries_later")).alias("entries_from_end"),
        "n_exits", "n_entries",
        F.coalesce(local_next, F.col("c_next_entry")).alias("next_entry"),
        (F.col("c_pairs_total") - F.col("c_pairs_later") - running_pairs).alias("pairs_before"),
    )


def _entry_side() -> list[Column]:
    return [F.col("id_crm_cliente"), F.col("t").alias("e_data"), F.col("label").alias("acao_entrada"), F.col("pairs_before"),
            (F.col("n_exits") - F.col("n_after")).alias("exits_upto"), F.col("next_entry")]


def _exit_side() -> list[Column]:
    return [F.col("t").alias("x_data"), F.col("suf_label"), (F.col("n_exits") - F.col("exits_from_end") + 1).alias("exit_index")]


def _pairs_of_short(stream: DataFrame) -> DataFrame:
    """Entries with each of their later exits, which are gathered in the same order by lead: no rows move again."""
    before = Window.partitionBy("id_crm_cliente").orderBy(*_newest_first()).rowsBetween(Window.unboundedPreceding, -1)
    later = F.collect_list(F.when(F.col("kind") == 1, F.struct(*_exit_side()))).over(before)
    entries = _annotate_short(stream).withColumn("_later", later).where(F.col("kind") == 0)
    return entries.select(*_entry_side(), F.explode_outer("_later").alias("_exit")).select("*", "_exit.*").drop("_exit")


def _pairs_of_long(stream: DataFrame, slices: int | None) -> DataFrame:
    """The same pairs by an equi-join on the lead with a time condition, which adaptive execution can split when
    one lead is heavily skewed."""
    # Both sides of the fan-out come from the annotated stream: write it once.
    annotated = materialize(_annotate(stream, slices))
    entries = annotated.where(F.col("kind") == 0).select(*_entry_side())
    exits = annotated.where(F.col("kind") == 1).select(F.col("id_crm_cliente").alias("x_lead"), *_exit_side())
    return entries.join(
        exits, (F.col("id_crm_cliente") == F.col("x_lead")) & (F.col("x_data") > F.col("e_data")), "left").drop("x_lead")


def lead_passages(classified: DataFrame, rules: Business = BUSINESS, sep: str = "",
                  slices: int | None = None) -> DataFrame:
    """Every entry paired with every strictly later exit of its lead (or with none).

    Pairs are ordered by entry (time, id, rule) then exit (time, id, rule). ``data_saida`` is the least
    exit time over this pair and all later pairs, else the next pair's entry time; ``status`` is the
    alphabetically least exit label over this pair and later pairs, else 'Aberto'.

    The pairwise output is quadratic per lead by definition, so no window runs over it. The linear
    entry/exit stream of each lead is annotated (see ``_annotate``) and each pair's values are plain
    expressions of its two sides:

    * the later pairs' exits are the entry's own exits after this one plus every exit strictly after
      the next entry's time, so ``data_saida = least(exit time, first exit after the next entry)`` and
      ``status = least(least label from this exit on, least label after the next entry)``;
    * the ordinal is the pairs of earlier entries plus this exit's rank among the entry's exits.
    """
    pairs = _by_length(_action_stream(classified, rules), slices, _pairs_of_short, _pairs_of_long)
    has_exit = F.col("x_data").isNotNull()
    ordinal = F.col("pairs_before") + F.when(has_exit, F.col("exit_index") - F.col("exits_upto")).otherwise(F.lit(1))
    out = pairs.select(
        "id_crm_cliente", "acao_entrada",
        F.col("e_data").alias("data_entrada"),
        F.when(has_exit, F.least(F.col("x_data"), F.col("next_entry.first_exit.t")))
        .otherwise(F.col("next_entry.t")).alias("data_saida"),
        ordinal.cast("int").alias("ordem_passagem"),
        F.when(has_exit, F.least(F.col("suf_label"), F.col("next_entry.label_after")))
        .otherwise(F.lit(OPEN_STATUS)).alias("status"),
    )
    return out.withColumn("chave_unica", _passage_key(F.col("id_crm_cliente"), F.col("ordem_passagem"), sep))


def lead_passages_first_exit(classified: DataFrame, rules: Business = BUSINESS, sep: str = "",
                             slices: int | None = None) -> DataFrame:
    """One passage per entry, closed by the lead's first exit strictly after it (no pairwise fan-out).

    In the newest-first stream of a lead's entries and exits, the earliest exit after an entry is its
    first later exit (lowest id and rule on ties) and the nearest later entry is the next entry. The
    stream is annotated as for the pairwise passages, so it is linear and no long lead needs to fit in
    one task.
    """
    annotated = _by_length(_action_stream(classified, rules), slices, _annotate_short, _annotate).where(F.col("kind") == 0)
    out = annotated.select(
        "id_crm_cliente",
        F.col("label").alias("acao_entrada"),
        F.col("t").alias("data_entrada"),
        F.coalesce(F.col("first_exit.t"), F.col("next_entry.t")).alias("data_saida"),
        (F.col("n_entries") - F.col("entries_from_end") + 1).cast("int").alias("ordem_passagem"),
        F.coalesce(F.col("first_exit.label"), F.lit(OPEN_STATUS)).alias("status"),
    )
    return out.withColumn("chave_unica", _passage_key(F.col("id_crm_cliente"), F.col("ordem_passagem"), sep))


def leads_with_passages(classified: DataFrame, rules: Business = BUSINESS) -> DataFrame:
    """Leads that have at least one passage, i.e. a dated entry action (no fan-out needed)."""
    return funnel_entries(classified, rules).select("id_crm_cliente").distinct()
