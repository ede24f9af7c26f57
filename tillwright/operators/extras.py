"""Extract JSON types, typed values and basket items from fields outside the event schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions import json_text
from tillwright.functions.records import EXTRA_COLUMN
from tillwright.operators.projection import with_column_no_pushdown

# A fixed schema for arbitrary keys and types. `text` holds the content of a string, or the JSON of any other value.
TYPED_EXTRA_TYPE = "map<string, struct<json_type: string, text: string>>"


def with_typed_extra(parsed_df: DataFrame) -> DataFrame:
    """Convert the `EXTRA_COLUMN` from `parse_whole_lines` to `TYPED_EXTRA_TYPE`, dropping keys with null values.

    A line is re-parsed for its JSON skeleton only if one of its extra values might not be a string.
    """
    may_have_non_string = F.exists(
        F.map_values(EXTRA_COLUMN),
        lambda text: json_text.infer_json_type(text) != "string",
    )
    skeleton_df = with_column_no_pushdown(
        parsed_df,
        "_shapes",
        F.when(may_have_non_string, json_text.parse_skeleton(F.col("line"))),
    )

    def to_typed_value(key: Column, text: Column) -> Column:
        json_type = json_text.infer_json_type(
            json_text.get_last_value(F.col("_shapes"), key)
        )
        return F.struct(json_type.alias("json_type"), text.alias("text"))

    non_null_extras = F.map_filter(EXTRA_COLUMN, lambda _, text: text.isNotNull())
    return skeleton_df.withColumn(
        EXTRA_COLUMN, F.transform_values(non_null_extras, to_typed_value)
    ).drop("_shapes")


def explode_extra_values(events: DataFrame) -> DataFrame:
    """Explode the typed `extra` map to one row per `event_id` and `field`, with a value column per `json_type`."""
    json_type = F.col("value.json_type")
    text = F.col("value.text")
    return events.select("event_id", F.explode("extra").alias("field", "value")).select(
        "event_id",
        "field",
        json_type,
        F.when(json_type == "string", text).alias("string_value"),
        F.when(json_type == "number", F.btrim(text, F.lit('"')).cast("double")).alias(
            "number_value"
        ),
        F.when(json_type == "boolean", text == "true").alias("boolean_value"),
        F.when(json_type.isin("array", "object"), text).alias("json_value"),
    )


def explode_basket_items(events: DataFrame) -> DataFrame:
    """Explode the `basket` array in the typed `extra` map to one row per item, with a 1-based `item_no`.

    `sku` is null unless it is a JSON string, and `qty` is null unless it is written as a JSON integer.
    """
    basket = json_text.get_last_value(F.col("extra"), F.lit("basket"))
    elements = F.when(
        basket["json_type"] == "array",
        F.try_parse_json(basket["text"]).cast("array<variant>"),
    )

    def get_item_field(name: str, data_type: str) -> Column:
        value = F.try_variant_get("item", f"$.{name}", "variant")
        return F.when(
            F.schema_of_variant(value) == data_type, value.cast(data_type)
        ).alias(name)

    items_df = events.select("*", F.posexplode(elements).alias("item_no", "item"))
    numbered_df = items_df.withColumn("item_no", F.col("item_no") + 1)
    return numbered_df.select(
        "*", get_item_field("sku", "STRING"), get_item_field("qty", "BIGINT")
    ).drop("extra", "item")
