"""Preparation: lookups and the enriched call-attempt fact table.

The fact table joins every in-scope dial attempt to its campaign, the lead's
latest import into that campaign, the lead's funnel context and opportunities,
and the agent's directory row; it numbers each lead's attempts per product and
flags connects, hello outcomes and opportunities.

Plan shape at scale: the attempt table is shuffled once, by lead. Adaptive
execution broadcasts campaigns and agents when they are small; the three
lead-keyed lookups (imports, context, opportunities) join on `id_lead` alone so
they reuse that one shuffle, and the per-lead attempt numbering reuses it too.
Attempts with no lead id would all hash to one task, so they take a separate
path that numbers them minute by minute.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialsense.config import (
    PARTNER_LABEL,
    UNKNOWN_COMPANY,
    FactConfig,
)
from dialsense.functions.expressions import flag, handle_seconds, local_seconds, ntz
from dialsense.functions.joins import lookup_join
from dialsense.functions.numbering import sequence_in_buckets
from dialsense.sources.tables import ATTEMPT_COLUMNS, Sources, require_columns

CAMPAIGN_COLUMNS = ("id_campaign", "campaign_name", "macro_product",
                    "campaign_group", "attempt_cap")
CONTEXT_COLUMNS = ("nm_business_context", "company_report_origin",
                   "planning_cluster_obt", "planning_operation",
                   "planning_conversion_cluster", "prospect_date")
SCOPED_COLUMNS = ATTEMPT_COLUMNS + ("call_datetime", "call_date", "call_hour",
                                    "handle_seconds")
FACT_COLUMNS = SCOPED_COLUMNS + (
    "planning_cluster", "cluster_original", "ts_imported", "n_tentativa",
) + CONTEXT_COLUMNS + ("is_alo", "is_opp", "is_connect", "email_norm",
                       "sales_company")


def campaign_lookup(campaigns: DataFrame) -> DataFrame:
    """The in-scope campaigns with name, product, group and attempt cap."""
    require_columns(campaigns, CAMPAIGN_COLUMNS, "campaign map")
    return campaigns.select(*CAMPAIGN_COLUMNS)


def agent_directory(users: DataFrame) -> DataFrame:
    """One row per agent: each column the maximum over the agent's rows.

    Columns are maximised independently, so one output row may mix values
    of different input rows. The company label is the partner's when the row
    has an e-mail and UNKNOWN otherwise; UNKNOWN sorts higher, so a single
    row without e-mail makes the agent UNKNOWN.
    """
    require_columns(users, ("id_agent", "user_name", "login", "email"), "dialer users")
    company = F.when(F.col("email").isNotNull(), F.lit(PARTNER_LABEL)) \
        .otherwise(F.lit(UNKNOWN_COMPANY))
    return users.groupBy("id_agent").agg(
        F.max("user_name").alias("user_name"),
        F.max("login").alias("login"),
        F.max("email").alias("email"),
        F.max(F.lower("email")).alias("email_norm"),
        F.max(company).alias("sales_company"),
    )


def user_key_by_email(dim_user: DataFrame) -> DataFrame:
    """Highest warehouse user key per lower-cased, non-null e-mail."""
    require_columns(dim_user, ("sk_user", "email"), "warehouse users")
    return (dim_user.where(F.col("email").isNotNull())
            .groupBy(F.lower("email").alias("email_norm"))
            .agg(F.max("sk_user").alias("sk_user")))


def latest_import(mailing: DataFrame) -> DataFrame:
    """Newest import per lead and campaign, with that import's batch label.

    Among imports sharing the newest time, the highest label is kept, so the
    result is deterministic.
    """
    require_columns(mailing, ("id_lead", "id_campaign", "joker_14", "ts_imported"), "mailing")
    newest = F.max(F.struct("ts_imported", "joker_14")).alias("m")
    return (mailing.groupBy("id_lead", "id_campaign").agg(newest)
            .select("id_lead", "id_campaign",
                    F.col("m.joker_14").alias("cluster_original"),
                    F.col("m.ts_imported").alias("ts_imported")))


def localised(attempts: DataFrame, zone: str) -> DataFrame:
    """Attempts whose times are UTC, with the wall-clock times of a zone instead.

    Each time follows the zone's rules for its own date, whatever the session's
    zone. Both kinds of timestamp are taken: an instant, and one without a zone
    whose digits are UTC.
    """
    def local(name: str) -> Column:
        at = F.col(name)
        if attempts.schema[name].dataType.typeName() == "timestamp":
            seconds = (F.unix_micros(at) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
            at = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
        return F.convert_timezone(F.lit("UTC"), F.lit(zone), at)

    return attempts.withColumns({c: local(c) for c in ("ts_started", "ts_call_ended", "ts_wrap_ended")})


def _campaign_fields(campaigns: DataFrame) -> DataFrame:
    return campaigns.select(
        "id_campaign",
        F.col("macro_product").alias("planning_cluster"),
        F.col("campaign_name").alias("cluster_original"),
    )


def _call_columns() -> list[Column]:
    """What follows from an attempt's own times: when it was, and how long it took."""
    return [F.col("ts_started").alias("call_datetime"), F.to_date("ts_started").alias("call_date"),
            F.hour("ts_started").alias("call_hour"), handle_seconds().alias("handle_seconds")]


def _in_scope(attempts: DataFrame, campaigns: DataFrame, cfg: FactConfig,
              lookups: "FactLookups | None" = None) -> DataFrame:
    """Attempts of listed campaigns from the start date, with campaign fields."""
    require_columns(attempts, ATTEMPT_COLUMNS, "dial attempts")
    recent = attempts.where(F.col("ts_started") >= ntz(cfg.attempts_since))
    if lookups is not None:
        joined = lookups.join(recent, "campaigns", "id_campaign", "inner", cfg.broadcast_rows)
    else:
        joined = lookup_join(recent, _campaign_fields(campaigns), "id_campaign", "inner",
                             cfg.broadcast_rows)
    return joined.select(
        *ATTEMPT_COLUMNS, *_call_columns(), "planning_cluster", "cluster_original",
    )


def scoped_attempts(attempts: DataFrame, campaigns: DataFrame,
                    cfg: FactConfig = FactConfig()) -> DataFrame:
    """In-scope attempts with call date, hour and handle seconds; repeats kept."""
    return _in_scope(attempts, campaigns, cfg).select(*SCOPED_COLUMNS)


def _context_candidates(funnel: DataFrame, cfg: FactConfig) -> DataFrame:
    """Best context row per lead among all funnel leads."""
    require_columns(funnel, ("sk_lead", "cd_funnel_step", "date", "planning_cluster"), "funnel")
    priority = F.lit(len(cfg.context_steps))
    for i, step in reversed(list(enumerate(cfg.context_steps))):
        priority = F.when(F.col("cd_funnel_step") == step, F.lit(i)).otherwise(priority)
    best = F.min(F.struct(
        priority.alias("p"), F.col("date").alias("prospect_date"),
        "nm_business_context", "company_report_origin",
        F.col("planning_cluster").alias("planning_cluster_obt"),
        "planning_operation", "planning_conversion_cluster",
    )).alias("b")
    return (funnel
            .where(F.col("cd_funnel_step").isin(*cfg.context_steps)
                   & (F.col("date") >= F.lit(cfg.funnel_since)))
            .groupBy("sk_lead").agg(best)
            .select("sk_lead", *[F.col(f"b.{c}").alias(c) for c in CONTEXT_COLUMNS]))


def context_of_leads(funnel: DataFrame, cfg: FactConfig = FactConfig()) -> DataFrame:
    """Funnel context per lead, dialled or not: prospect row first, then earliest."""
    return _context_candidates(funnel, cfg).withColumnRenamed("sk_lead", "id_lead")


def opportunities(funnel: DataFrame, cfg: FactConfig) -> DataFrame:
    """Earliest opportunity date per lead and converter, over all funnel leads."""
    return (funnel
            .where(F.col("cd_funnel_step").startswith(cfg.opportunity_prefix)
                   & (F.col("date") >= F.lit(cfg.funnel_since)))
            .groupBy(F.col("sk_lead").alias("id_lead"), "sk_user_conversion")
            .agg(F.min("date").alias("first_opp_date")))


def _dialled_leads(attempts: DataFrame, campaigns: DataFrame, cfg: FactConfig,
                   tasks: int | None = None) -> DataFrame:
    """Each dialled lead once."""
    leads = _in_scope(attempts, campaigns, cfg).where(F.col("id_lead").isNotNull()).select("id_lead")
    return _by_lead(leads, "id_lead", tasks).distinct()


def lead_context(funnel: DataFrame, attempts: DataFrame, campaigns: DataFrame,
                 cfg: FactConfig = FactConfig(), tasks: int | None = None) -> DataFrame:
    """Funnel context of each dialled lead: prospect row first, then earliest."""
    leads = _dialled_leads(attempts, campaigns, cfg, tasks)
    ctx = _context_candidates(_by_lead(funnel, "sk_lead", tasks), cfg)
    return ctx.join(leads, ctx["sk_lead"] == leads["id_lead"], "left_semi")


def first_opportunity(funnel: DataFrame, attempts: DataFrame, campaigns: DataFrame,
                      cfg: FactConfig = FactConfig(), tasks: int | None = None) -> DataFrame:
    """Earliest opportunity date per dialled lead and converting user."""
    leads = _dialled_leads(attempts, campaigns, cfg, tasks)
    return opportunities(_by_lead(funnel, "sk_lead", tasks), cfg).join(leads, "id_lead", "left_semi")


def _by_lead(df: DataFrame, lead: str, tasks: int | None) -> DataFrame:
    """The rows dealt by lead into so many parts; as they are without a number."""
    return df.repartition(tasks, lead) if tasks else df


def _imports_by_lead(mailing: DataFrame, campaigns: DataFrame, cfg: FactConfig,
                     tasks: int | None = None) -> DataFrame:
    """Per lead, a map campaign -> latest import time (in-scope campaigns only).

    Keyed by lead alone, so the fact build joins it on the same shuffle as the
    other lead lookups; a map holds at most one entry per listed campaign.
    """
    scoped = lookup_join(mailing, campaigns.select("id_campaign"), "id_campaign",
                         "left_semi", cfg.broadcast_rows)
    per_campaign = _by_lead(scoped, "id_lead", tasks).groupBy("id_lead", "id_campaign").agg(
        F.max("ts_imported").alias("ts_imported"))
    return per_campaign.groupBy("id_lead").agg(
        F.map_from_entries(F.collect_list(F.struct("id_campaign", "ts_imported")))
        .alias("__imports"))


@dataclass(frozen=True)
class FactLookups:
    """The lookup tables of the fact build, keyed by campaign, lead or agent."""

    campaigns: DataFrame
    imports: DataFrame
    context: DataFrame
    opportunities: DataFrame
    latest_opportunity: DataFrame
    directory: DataFrame
    # Lookups whose size was checked once and can be broadcast without a recount.
    broadcastable: frozenset = frozenset()
    # Rows of the campaign lookup, once counted.
    campaign_rows: int | None = None

    def pinned(self, max_broadcast_rows: int = FactConfig().broadcast_rows) -> "FactLookups":
        """The same lookups materialised once in the checkpoint folder.

        Campaign and agent lookups are counted once here, so later joins to
        them need no size check.
        """
        frames = [df.checkpoint(eager=True) for df in (
            self.campaigns, self.imports, self.context, self.opportunities,
            self.latest_opportunity, self.directory)]
        n_campaigns = frames[0].count()
        small = frozenset(["campaigns"] if n_campaigns <= max_broadcast_rows else [])
        if frames[5].count() <= max_broadcast_rows:
            small = small | {"directory"}
        return FactLookups(*frames, broadcastable=small, campaign_rows=n_campaigns)

    def campaign_count(self) -> int:
        """Rows of the campaign lookup (a configuration-sized table)."""
        return self.campaign_rows if self.campaign_rows is not None else self.campaigns.count()

    def join(self, big: DataFrame, name: str, on, how: str, max_rows: int) -> DataFrame:
        small = getattr(self, name)
        if name in self.broadcastable:
            return big.join(F.broadcast(small), on, how)
        return lookup_join(big, small, on, how, max_rows)


def fact_lookups(sources: Sources, cfg: FactConfig = FactConfig(), tasks: int | None = None) -> FactLookups:
    """Build every lookup the fact table joins to, from the raw extracts.

    With `tasks`, rows are dealt by lead into so many parts before they are
    grouped, so that no part grows with the extracts.
    """
    require_columns(sources.users, ("id_agent", "email"), "dialer users")
    funnel = _by_lead(sources.funnel, "sk_lead", tasks)
    opps = opportunities(funnel, cfg)
    return FactLookups(
        campaigns=_campaign_fields(sources.campaigns),
        imports=_imports_by_lead(sources.mailing, sources.campaigns, cfg, tasks),
        context=context_of_leads(funnel, cfg),
        opportunities=opps,
        latest_opportunity=opps.groupBy("id_lead").agg(F.max("first_opp_date").alias("__opp_date")),
        directory=agent_directory(sources.users).select("id_agent", "email_norm", "sales_company"),
    )


def minute() -> Column:
    """The minute of an attempt's start, counted from 1970."""
    return F.floor(local_seconds(F.col("ts_started")) / 60)


def single_attempts(facts: DataFrame) -> DataFrame:
    """The facts of attempts with a lead, each attempt once and numbered as such.

    `facts` must tell copies apart (`mark_copies` of attempt_facts). Equals the
    deduplicated fact table without its lead-less attempts.
    """
    own = Window.partitionBy("id_lead", "planning_cluster").orderBy("ts_started", "id_attempts_raw_data")
    return (facts.where(~F.col("is_copy") & F.col("id_lead").isNotNull())
            .withColumn("n_tentativa", F.row_number().over(own)).drop("is_copy"))


def attempt_facts(sources: Sources, cfg: FactConfig = FactConfig(),
                  dedupe_opportunities: bool = False, mark_copies: bool = False,
                  tasks: int | None = None) -> DataFrame:
    """The enriched attempt fact table.

    Each attempt is repeated once per opportunity converter of its lead whose
    first opportunity date is on or after the call date (the fan-out the
    conversion analysis expects), and numbered after that. With
    `dedupe_opportunities` each attempt yields exactly one row, flagged as an
    opportunity when the lead's latest first-opportunity date is on or after
    the call date. With `mark_copies` a column is_copy is true for all but one
    of an attempt's repetitions. `tasks` is the number of parts to deal leads into.
    """
    return facts_from_attempts(sources.attempts, fact_lookups(sources, cfg, tasks), cfg,
                               dedupe_opportunities, mark_copies=mark_copies, tasks=tasks)


def facts_from_attempts(attempts: DataFrame, lookups: FactLookups,
                        cfg: FactConfig = FactConfig(),
                        dedupe_opportunities: bool = False,
                        mark_copies: bool = False, numbered: bool = True,
                        tasks: int | None = None) -> DataFrame:
    """The fact table of `attempts` given prebuilt lookups (see attempt_facts).

    With `numbered=False` n_tentativa is left NULL, for callers that number the
    rows together with others.
    """
    return with_details(looked_up_by_lead(attempts, lookups, cfg, dedupe_opportunities, mark_copies,
                                          numbered, tasks=tasks), lookups, cfg)


def looked_up_by_lead(attempts: DataFrame, lookups: FactLookups, cfg: FactConfig = FactConfig(),
                      dedupe_opportunities: bool = False, mark_copies: bool = False,
                      numbered: bool = True, number_single: bool = False,
                      tasks: int | None = None) -> DataFrame:
    """The part of a fact that depends on its lead: product, import, context, opportunity and number.

    `with_details` adds the rest; rows that move in between are narrower
    without it. `number_single` adds n_single, an attempt's number with its
    copies left out.
    """
    # Lead-keyed lookups: all joined on id_lead, sharing one shuffle of the plain attempts.
    keyed = _by_lead(attempts.where(F.col("id_lead").isNotNull()), "id_lead", tasks)
    keyed = _in_scope(keyed, None, cfg, lookups)
    joined = (keyed.join(lookups.imports, "id_lead", "left")
              .withColumn("ts_imported", F.element_at(F.col("__imports"), F.col("id_campaign")))
              .drop("__imports")
              .join(lookups.context, "id_lead", "left"))
    if dedupe_opportunities:
        joined = (joined.join(lookups.latest_opportunity, "id_lead", "left")
                  .withColumn("is_opp", flag(F.col("__opp_date") >= F.col("call_date")))
                  .withColumn("__converter", F.lit(None).cast("bigint"))
                  .drop("__opp_date"))
    else:
        o = lookups.opportunities.select(F.col("id_lead").alias("__opp_lead"),
                                         F.col("sk_user_conversion").alias("__converter"),
                                         F.col("first_opp_date").alias("__opp_date"))
        if mark_copies:
            # An attempt that matches any opportunity of its lead matches the latest.
            latest_first = Window.partitionBy("__opp_lead").orderBy(F.desc("__opp_date"), "__converter")
            o = o.withColumn("is_copy", F.row_number().over(latest_first) > 1)
        joined = (joined.join(o, (F.col("id_lead") == F.col("__opp_lead"))
                              & (F.col("__opp_date") >= F.col("call_date")), "left")
                  .withColumn("is_opp", flag(F.col("__opp_lead").isNotNull()))
                  .drop("__opp_lead", "__opp_date"))
    order = [F.col("ts_started"), F.col("id_attempts_raw_data"),
             F.col("__converter").asc_nulls_first()]
    w = Window.partitionBy("id_lead", "planning_cluster").orderBy(*order)

    # Attempts without a lead: no lead lookup can match; number them in time buckets.
    orphans = _in_scope(attempts.where(F.col("id_lead").isNull()), None, cfg, lookups).select(
        "*",
        F.lit(None).cast("timestamp_ntz").alias("ts_imported"),
        *[F.lit(None).cast("date" if c == "prospect_date" else "string").alias(c)
          for c in CONTEXT_COLUMNS],
        F.lit(0).alias("is_opp"),
        F.lit(None).cast("bigint").alias("__converter"),
        *([F.lit(False).alias("is_copy")] if mark_copies else []),
    )
    if numbered:
        # One group per product, too large for a task: numbered minute by minute.
        orphans = sequence_in_buckets(orphans, ["planning_cluster"], minute(), order, "n_tentativa")
        joined = joined.withColumn("n_tentativa", F.row_number().over(w))
        if number_single:
            so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            is_single = F.when(F.col("is_copy"), F.lit(0)).otherwise(F.lit(1))
            joined = joined.withColumn("n_single", F.sum(is_single).over(so_far).cast("int"))
            orphans = orphans.withColumn("n_single", F.col("n_tentativa"))
        facts = joined.unionByName(orphans)
    else:
        facts = joined.unionByName(orphans).withColumn("n_tentativa", F.lit(None).cast("int"))
    extra = [F.coalesce("is_copy", F.lit(False)).alias("is_copy")] if mark_copies else []
    return facts.select(*ATTEMPT_COLUMNS, "call_date", "planning_cluster", "cluster_original", "ts_imported",
                        "n_tentativa", *CONTEXT_COLUMNS, "is_opp", *extra, *(["n_single"] if number_single else []))


def with_details(facts: DataFrame, lookups: FactLookups, cfg: FactConfig = FactConfig()) -> DataFrame:
    """Whole facts from `looked_up_by_lead`: with the agent and all that follows from the attempt alone."""
    extra = [c for c in ("is_copy", "n_single") if c in facts.columns]
    facts = lookups.join(facts, "directory", "id_agent", "left", cfg.broadcast_rows)
    return facts.select(
        *ATTEMPT_COLUMNS, *_call_columns(), "planning_cluster", "cluster_original", "ts_imported",
        "n_tentativa", *CONTEXT_COLUMNS,
        flag(F.col("id_disposition").isin(*cfg.hello_dispositions)).alias("is_alo"),
        "is_opp",
        flag(F.col("id_disposition") == cfg.connect_disposition).alias("is_connect"),
        "email_norm", "sales_company", *extra,
    )
