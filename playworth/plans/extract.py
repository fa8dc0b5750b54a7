"""Stage one: build the weekly CSV export from the eight raw tables."""

from pyspark.sql import DataFrame

from playworth.config import ContactRules, PlayScope
from playworth.operators.weekly_kpi import EXTRACT_TABLES, weekly_kpi
from playworth.sources.csv_files import write_csv
from playworth.sources.scratch import materialise
from playworth.sources.warehouse import Warehouse, require_inputs_not_overwritten


def run_extraction(
    warehouse: Warehouse,
    scope: PlayScope,
    output_folder: str,
    rules: ContactRules = ContactRules(),
) -> DataFrame:
    """Export and return the weekly KPIs of the players eligible for contact.

    The previous export is overwritten only after the new rows have been materialised.
    """
    require_inputs_not_overwritten(
        warehouse.spark, map(warehouse.location, EXTRACT_TABLES), [output_folder]
    )
    weekly = materialise(weekly_kpi(warehouse.tables(EXTRACT_TABLES), scope, rules))
    write_csv(weekly, output_folder)
    return weekly
