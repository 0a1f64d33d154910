"""Portfolio jobs: moments on the training years, weights, whole-share
allocation and the out-of-sample evaluation on the test year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.columns import series_window
from barlake.functions.joins import checked_broadcast
from barlake.operators import frontier, yearly
from barlake.operators import portfolio as pf
from barlake.operators.returns import simple_return
from barlake.plans import market
from barlake.sources import bars as bars_src
from barlake.sources import reference
from barlake.sources.tables import read_table, write_table

PORTFOLIO = pf.PORTFOLIO
OPTIMISER_RF = 0.0
REPORT_RF = 0.038
CAPITAL = 1_000_000.0


class Moments:
    """Training and test inputs shared by the portfolio jobs.

    Jobs that use them in many steps have them ``stored``: the bars of members,
    and the returns that covariances are made of, are then written once and read
    back by every step."""

    def __init__(self, spark: SparkSession, base: str, stored: bool = False):
        self.spark, self.base, self.stored = spark, base, stored
        self.members = read_table(spark, base, "portfolio_members")
        raw = bars_src.read_daily_bars(spark, base)
        if stored:
            held = self.members.select("symbol").distinct()
            raw = write_table(raw.join(held, "symbol", "left_semi").distinct(), "portfolio_bars")
        self.clean = bars_src.validate_bars(raw)
        deduped = bars_src.clustered_series(raw)
        with_bars = self.clean.select("symbol").distinct()
        self.universe = self.members.select(PORTFOLIO, "symbol").distinct().join(with_bars, "symbol", "left_semi")
        self.train_returns = pf.period_returns(deduped, pf.TRAIN)
        self.test_returns = pf.period_returns(deduped, pf.TEST)

    def mu(self) -> DataFrame:
        return pf.expected_returns(self.train_returns, self.universe)

    def member_returns(self) -> DataFrame:
        mu = self.mu().select(PORTFOLIO, "symbol")
        return mu.join(self.train_returns.filter(F.col("ret").isNotNull()), "symbol")

    def cov(self) -> DataFrame:
        returns = self.member_returns()
        return pf.shrunk_covariance(write_table(returns, "portfolio_train_returns") if self.stored else returns)

    def weights(self) -> DataFrame:
        """Stated weights (1/N when a portfolio states none) over members
        that have an expected return."""
        return pf.stated_weights(self.members, self.mu())

    def last_train_close(self) -> DataFrame:
        end = F.lit(pf.TRAIN[1]).cast("date")
        return self.clean.filter(F.col("ts") <= end).groupBy("symbol").agg(F.max_by("close", "ts").alias("price"))

    def test_closes(self) -> DataFrame:
        start, end = (F.lit(d).cast("date") for d in pf.TEST)
        return self.clean.filter(F.col("ts").between(start, end)).select("symbol", "ts", "close")

    def sectors(self) -> DataFrame:
        return reference.equity_sectors(read_table(self.spark, self.base, "security_master"))

    def limits(self) -> DataFrame:
        lim = read_table(self.spark, self.base, "sector_limits")
        return lim.select("scenario", reference.canonical_sector("sector").alias("sector"), "lower", "upper")


def expected_returns(spark: SparkSession, base: str) -> DataFrame:
    return Moments(spark, base).mu()


def shrunk_covariance(spark: SparkSession, base: str) -> DataFrame:
    return Moments(spark, base).cov()


def return_covariance(spark: SparkSession, base: str) -> DataFrame:
    rets = market.simple_returns(spark, base)
    return pf.pairwise_covariance(rets)


def max_sharpe_weights(spark: SparkSession, base: str) -> DataFrame:
    m = Moments(spark, base)
    w = pf.optimal_weights(m.mu(), m.cov(), OPTIMISER_RF)
    return w.select(PORTFOLIO, "symbol", "weight", "status")


def sector_limited_weights(spark: SparkSession, base: str) -> DataFrame:
    m = Moments(spark, base)
    w = pf.optimal_weights(m.mu(), m.cov(), OPTIMISER_RF, m.sectors(), m.limits())
    return w.select(PORTFOLIO, "scenario", "symbol", "weight", "status")


def efficient_frontier(spark: SparkSession, base: str) -> DataFrame:
    """The least volatility at 20 levels of return per portfolio. The weights
    behind each point are written as a table."""
    m = Moments(spark, base, stored=True)
    weights = write_table(frontier.frontier_weights(m.mu(), m.cov()), "frontier_weights")
    return weights.select(PORTFOLIO, "point", "exp_return", "exp_vol").distinct()


def clean_weights(spark: SparkSession, base: str) -> DataFrame:
    members = read_table(spark, base, "portfolio_members").filter(F.col("weight").isNotNull())
    return pf.clean_weights(members.select(PORTFOLIO, "symbol", "weight").distinct())


def expected_performance(spark: SparkSession, base: str) -> DataFrame:
    m = Moments(spark, base)
    return pf.expected_performance(m.weights(), m.mu(), m.cov(), REPORT_RF)


def allocate_shares(spark: SparkSession, base: str) -> DataFrame:
    m = Moments(spark, base)
    return pf.allocate_shares(m.weights(), m.last_train_close(), CAPITAL)


def constant_weight_returns(spark: SparkSession, base: str) -> DataFrame:
    m = Moments(spark, base)
    return pf.constant_weight_returns(m.weights(), m.test_returns, m.test_closes())


def fixed_share_returns(spark: SparkSession, base: str) -> DataFrame:
    m = Moments(spark, base)
    shares = pf.allocate_shares(m.weights(), m.last_train_close(), CAPITAL)
    return pf.fixed_share_returns(shares, m.test_closes())


def _index_test_returns(spark: SparkSession, base: str) -> DataFrame:
    start, end = (F.lit(d).cast("date") for d in pf.TEST)
    idx = market.index_closes(spark, base).filter(F.col("ts").between(start, end))
    w = series_window(["index_code"])
    return idx.select("ts", (F.col("index_close") / F.lag("index_close").over(w) - F.lit(1.0)).alias("ret"))


def scenario_report(spark: SparkSession, base: str) -> DataFrame:
    m = Moments(spark, base)
    weights = m.weights()
    cw = pf.constant_weight_returns(weights, m.test_returns, m.test_closes()).withColumn(
        "method", F.lit("constant_weight")
    )
    shares = pf.allocate_shares(weights, m.last_train_close(), CAPITAL)
    fs = pf.fixed_share_returns(shares, m.test_closes()).withColumn("method", F.lit("fixed_shares"))
    idx = _index_test_returns(spark, base).select(
        F.lit(None).cast("string").alias(PORTFOLIO), "ts", "ret", F.lit("index").alias("method")
    )
    rows = cw.select(PORTFOLIO, "ts", "ret", "method").unionByName(fs.select(PORTFOLIO, "ts", "ret", "method"))
    return pf.evaluation(rows.unionByName(idx), [PORTFOLIO, "method"], REPORT_RF)


def sector_exposure(spark: SparkSession, base: str) -> DataFrame:
    members = read_table(spark, base, "portfolio_members")
    weights = pf.stated_weights(members)
    sectors = reference.equity_sectors(read_table(spark, base, "security_master"))
    return (
        weights.join(sectors, "symbol", "left")
        .withColumn("sector", F.coalesce("sector", F.lit(reference.UNKNOWN_SECTOR)))
        .groupBy(PORTFOLIO, "sector")
        .agg(F.sum("weight").alias("weight"))
    )


def portfolio_optimisation_job(spark: SparkSession, base: str) -> DataFrame:
    """Moments written once and reused by every scenario; sector-limited
    weights, cleaned; whole shares; and the out-of-sample report per
    portfolio, scenario and evaluation method. Each stage is a written table."""
    m = Moments(spark, base, stored=True)
    mu = write_table(m.mu(), "portfolio_mu")
    cov = write_table(m.cov(), "portfolio_cov")
    raw = pf.optimal_weights(mu, cov, OPTIMISER_RF, m.sectors(), m.limits())
    weights = write_table(pf.clean_weights(raw), "portfolio_weights")
    keys = [PORTFOLIO, "scenario"]
    usable = weights.filter(F.col("status") == "optimal").select(*keys, "symbol", "weight")
    shares = write_table(pf.allocate_shares(usable, m.last_train_close(), CAPITAL, keys), "portfolio_shares")
    cw = pf.constant_weight_returns(usable, m.test_returns, m.test_closes(), keys).withColumn(
        "method", F.lit("constant_weight")
    )
    fs = pf.fixed_share_returns(shares, m.test_closes(), keys).withColumn("method", F.lit("fixed_shares"))
    cols = [*keys, "ts", "ret", "method"]
    metrics = pf.evaluation(cw.select(*cols).unionByName(fs.select(*cols)), [*keys, "method"], REPORT_RF)
    status = weights.groupBy(*keys).agg(F.first("status").alias("status"))
    methods = F.explode(F.array(F.lit("constant_weight"), F.lit("fixed_shares"))).alias("method")
    grid = status.select(*keys, "status", methods)
    report = grid.join(metrics, [*keys, "method"], "left").select(
        *keys, "method", "status", "total_return", "ann_vol", "sharpe"
    )
    return write_table(report, "portfolio_report")


def yearly_reoptimised_portfolios(spark: SparkSession, base: str, years: range = range(2016, 2024)) -> DataFrame:
    """Weights chosen each year on the bars before it, held for that year and
    compared with equal weights. Weights and results are written as tables."""
    members = read_table(spark, base, "portfolio_members")
    held = members.select("symbol").distinct()
    bars = bars_src.clustered_series(bars_src.read_daily_bars(spark, base).join(held, "symbol", "left_semi"))
    bars = write_table(bars.where(F.col("ts") >= F.lit(pf.TRAIN[0]).cast("date")).select("symbol", "ts", "close"), "yearly_bars")
    runs = write_table(yearly.runs(members, bars, years), "yearly_runs")
    returns = write_table(simple_return(bars).select("symbol", "ts", "ret"), "yearly_returns")
    past = write_table(yearly.past_returns(runs, returns), "yearly_past_returns")
    weights = yearly.run_weights(runs, yearly.run_means(runs, returns), pf.shrunk_covariance(past))
    weights = write_table(weights, "yearly_weights")
    return write_table(yearly.year_results(weights, bars, REPORT_RF), "yearly_results")
