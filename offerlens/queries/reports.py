"""Campaign reports: funnels, financials, scorecards and data profiling."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import (
    attribution,
    financials,
    funnels,
    performance,
    profiling,
    sketches,
    uplift,
)
from offerlens.plans.campaign import Campaign


def offer_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return sends, on-time views, attributed conversions and earned and wasted rewards per offer type."""
    return funnels.offer_funnel(Campaign.load(spark, folder).runs)


def attribution_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare conversions and earned rewards per offer type under ordinal and latest-receipt attribution."""
    campaign = Campaign.load(spark, folder)
    latest_receipt_df = attribution.latest_receipt_attribution(
        campaign.events, campaign.portfolio
    )
    return funnels.attribution_comparison(
        campaign.runs, latest_receipt_df, campaign.portfolio
    )


def send_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute one-week spend and cost uplift per send day, using that day's non-recipients as the control group."""
    campaign = Campaign.load(spark, folder)
    return uplift.send_uplift(campaign.events, campaign.profiles)


def rewards_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return earned rewards and their share of the total per offer type, omitting types with none."""
    return funnels.rewards_by_type(Campaign.load(spark, folder).runs)


def repeat_sends(spark: SparkSession, folder: str) -> DataFrame:
    """Count sends, split by whether the person received that offer once or multiple times."""
    return funnels.repeat_sends(Campaign.load(spark, folder).events)


def completion_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compare recorded completions with those attributed to a viewed offer."""
    return funnels.completion_attribution(Campaign.load(spark, folder).runs)


def misattribution_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Break down misattributed completions and their wasted rewards by reason."""
    return funnels.misattribution_reasons(Campaign.load(spark, folder).runs)


def customer_misattribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return misattributed completions and rewards per person."""
    campaign = Campaign.load(spark, folder)
    return funnels.customer_misattribution(campaign.runs, campaign.events)


def wasted_rewards(spark: SparkSession, folder: str) -> DataFrame:
    """Return paid, earned and wasted rewards, overall and for bogo and discount offers."""
    campaign = Campaign.load(spark, folder)
    return funnels.wasted_rewards(campaign.runs, campaign.events)


def recorded_vs_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Compare receipt, view and completion counts before and after attribution."""
    campaign = Campaign.load(spark, folder)
    return funnels.recorded_vs_corrected(campaign.events, campaign.rollup)


def customer_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count members at each offer funnel stage: received, viewed and completed."""
    return funnels.customer_funnel(Campaign.load(spark, folder).rollup)


def campaign_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue, cost per acquisition, order size and ROI using both attributed and recorded cost."""
    campaign = Campaign.load(spark, folder)
    return financials.campaign_financials(
        campaign.profiles, campaign.runs, campaign.spend_of_buyers
    )


def daily_campaign_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily offer activity, buyers, revenue and reward cost, with running totals."""
    return financials.daily_campaign_ledger(Campaign.load(spark, folder).events)


def offer_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return performance metrics for each offer in the portfolio."""
    campaign = Campaign.load(spark, folder)
    return performance.offer_performance(campaign.runs, campaign.portfolio)


def channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return funnel counts and rates by distribution channel and offer type."""
    return performance.channel_performance(Campaign.load(spark, folder).runs)


def demographic_response(spark: SparkSession, folder: str) -> DataFrame:
    """Return funnel metrics and revenue by gender, age decade and membership year, with all subtotals."""
    return performance.demographic_response(Campaign.load(spark, folder).customers)


def response_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Return time to view and time to complete for each offer, in hours."""
    return performance.response_latency(Campaign.load(spark, folder).runs)


def observation_span(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of events, people and days observed, and the membership date range."""
    campaign = Campaign.load(spark, folder)
    return profiling.observation_span(campaign.events, campaign.profiles)


def category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return ranked frequencies of event names, genders and the types of offers sent."""
    campaign = Campaign.load(spark, folder)
    return profiling.category_frequencies(
        campaign.events, campaign.profiles, campaign.runs
    )


def describe_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric customer feature."""
    return profiling.describe_numeric_columns(Campaign.load(spark, folder).customers)


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Pearson correlations between demographics, spending features and conversion rates."""
    return profiling.correlations(Campaign.load(spark, folder).customers)


def customer_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ten-bin histograms of join date, age, income, response rates and conversion rates."""
    campaign = Campaign.load(spark, folder)
    return profiling.customer_histograms(campaign.customers, campaign.profiles)


def approx_offer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of people at each funnel stage, per offer, per offer type and overall."""
    campaign = Campaign.load(spark, folder)
    return sketches.approx_offer_reach(campaign.events, campaign.portfolio)


def approx_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quartiles and tail percentiles of order size, spend per person and income."""
    campaign = Campaign.load(spark, folder)
    return sketches.approx_spend_quantiles(
        campaign.events, campaign.spend, campaign.profiles
    )
