"""Resend products that failed in earlier runs, whether or not they have changed."""

from pyspark.sql import DataFrame

from nightshelf.model.attributes import DEFAULT_MAP, AttributeMap
from nightshelf.model.schemas import KEY
from nightshelf.operators.documents import build_documents
from nightshelf.operators.failures import failing_products
from nightshelf.operators.snapshot import current_rows, filter_sources_by_codes
from nightshelf.sinks.outputs import Outputs
from nightshelf.sinks.publish import RequestLimits, get_product_outcomes, publish
from nightshelf.sources.tables import Sources
from nightshelf.storage import files
from nightshelf.storage.scratch import materialize, working_tables
from nightshelf.transports.delivery import Transport


def resend_failures(
    sources: Sources,
    response_log: DataFrame,
    transport: Transport,
    outputs: Outputs,
    run_id: int,
    attribute_map: AttributeMap = DEFAULT_MAP,
    limits: RequestLimits = RequestLimits(),
) -> DataFrame:
    """Publish the current document of every product whose latest response in a phase is a failure.

    Returns each such product with its `outcome` and two phase statuses. Products that are no longer
    in the snapshot are not sent and get the outcome 'gone'.
    """
    if files.exists(sources.spark, outputs.path("responses", run_id)):
        raise FileExistsError(
            f"run {run_id} already has responses; choose a new run id"
        )
    codes = failing_products(response_log).selectExpr(f"identifier AS {KEY}").distinct()
    codes = materialize(codes, "failing-codes")
    with working_tables():
        products = materialize(
            current_rows(filter_sources_by_codes(sources, codes)), "resent-rows"
        )
        documents = build_documents(products, attribute_map)
        responses = publish(documents, transport, outputs, run_id, limits)
    outcomes = codes.toDF("identifier").join(
        get_product_outcomes(responses), "identifier", "left"
    )
    return outcomes.selectExpr(
        "identifier",
        "coalesce(outcome, 'gone') AS outcome",
        "values_status",
        "associations_status",
    )
