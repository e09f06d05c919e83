"""Contract documents: parsing, defaults, perspectives and term tables.

A deal is one JSON document per contract. Parsing happens per row with
``from_json`` into a superset schema whose scalars are read as text, so that
numbers written as text are accepted and wrong types are detected instead of
silently nulled. Required fields, union tags and formats are then checked with
higher-order functions inside the row, and a typed deal struct is built with
the defaults the document implies. All of it is narrow: a deal is never split
across rows, so no shuffle is needed until term tables are joined to usage.

Direction keys: ``inbound``, ``outbound`` (a party's view) and
``client_to_partner``, ``partner_to_client`` (the stored form).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamsettle.functions.columns import lenient_double, uuid_from_text
from roamsettle.functions.memo import per_session

DIRECTIONS = ["inbound", "outbound", "client_to_partner", "partner_to_client"]
KINDS = ["iot_rates", "commitments", "tap_rates"]

# Accepted spellings of a boolean written as text.
TRUE_WORDS = ["true", "1", "yes", "on", "t", "y"]
FALSE_WORDS = ["false", "0", "no", "off", "f", "n"]

_TIER = ("struct<rate:string,rate_unit:string,rate_type:string,charge_unit:string,"
         "charge_type:string,threshold:string,threshold_type:string>")
_IOT = ("struct<uuid:string,model_type:string,service:string,destination:string,"
        "serving_party:array<string>,served_party:array<string>,back_to_first:string,"
        "balanced_rate:string,balanced_rate_unit:string,balanced_rate_type:string,"
        f"tiers:array<{_TIER}>>")
_SR = "struct<uuid:string,service:string,rate:string,rate_unit:string,rate_type:string>"
_COMMIT = ("struct<uuid:string,commitment_type:string,destination:string,"
           "serving_party:array<string>,served_party:array<string>,amount:string,"
           f"volume:string,volume_type:string,service_rates:array<{_SR}>>")
_TAP = ("struct<uuid:string,model_type:string,service:string,destination:string,"
        "serving_party:array<string>,served_party:array<string>,rate:string,rate_unit:string,"
        "rate_type:string,charge_unit:string,charge_type:string>")
DIRECTION_SCHEMA = (f"struct<currency_code:string,tax:string,tap_rate_tax:string,"
                    f"tap_rate_currency_code:string,iot_rates:array<{_IOT}>,"
                    f"commitments:array<{_COMMIT}>,tap_rates:array<{_TAP}>>")
DOCUMENT_SCHEMA = (
    "struct<deal_type:string,contract_period:struct<start_period:string,end_period:string>,"
    "contract_template_uuid:string,client_uuid:string,partner_uuid:string,laterality:string,"
    "direction:string,addendums:array<struct<heading:string,content:string,org_uuid:string,"
    "addendum_type:string>>,inbound:string,outbound:string,client_to_partner:string,"
    "partner_to_client:string>"
)

# A UUID as Python's UUID type reads it: 32 hex digits, optionally hyphenated
# 8-4-4-4-12, optionally in braces or with a urn prefix.
LOOSE_UUID = (r"^(urn:uuid:)?\{?[0-9A-Fa-f]{8}-?[0-9A-Fa-f]{4}-?[0-9A-Fa-f]{4}-?"
              r"[0-9A-Fa-f]{4}-?[0-9A-Fa-f]{12}\}?$")


def _empty(t: str = "string") -> Column:
    return F.array().cast(f"array<{t}>")


def _all(arr: Column, pred) -> Column:
    """True when every element satisfies ``pred`` (an absent list is true)."""
    return F.coalesce(F.forall(arr, pred), F.lit(True))


def _num(x: Column) -> Column:
    return x.isNotNull() & lenient_double(x).isNotNull()


def _int_or_null(x: Column) -> Column:
    d = lenient_double(x)
    return x.isNull() | (d.isNotNull() & (d == F.floor(d)))


def _bool(x: Column) -> Column:
    lx = F.lower(x)
    return F.when(lx.isin(TRUE_WORDS), F.lit(True)).when(lx.isin(FALSE_WORDS), F.lit(False))


def _bool_ok(x: Column) -> Column:
    return x.isNotNull() & _bool(x).isNotNull()


def _uuid_ok(x: Column) -> Column:
    return x.isNull() | x.rlike(LOOSE_UUID)


def _parties_ok(t: Column) -> Column:
    return (t["destination"].isNotNull() & t["serving_party"].isNotNull()
            & t["served_party"].isNotNull() & t["service"].isNotNull()
            & _all(t["serving_party"], lambda p: p.isNotNull())
            & _all(t["served_party"], lambda p: p.isNotNull())
            & _uuid_ok(t["uuid"]))


def _tier_ok(t: Column) -> Column:
    return (_num(t["rate"]) & _num(t["rate_unit"]) & t["rate_type"].isNotNull()
            & _num(t["charge_unit"]) & t["charge_type"].isNotNull() & _int_or_null(t["threshold"]))


def _iot_ok(r: Column) -> Column:
    balanced_ok = (_num(r["balanced_rate"]) & _num(r["balanced_rate_unit"])
                   & r["balanced_rate_type"].isNotNull())
    return (_parties_ok(r) & _bool_ok(r["back_to_first"]) & r["tiers"].isNotNull()
            & _all(r["tiers"], _tier_ok)
            & ((r["model_type"] == "structured")
               | ((r["model_type"] == "balanced") & balanced_ok)))


def _commit_ok(c: Column) -> Column:
    sr_ok = _all(c["service_rates"], lambda s: s["service"].isNotNull() & _num(s["rate"])
                 & _num(s["rate_unit"]) & s["rate_type"].isNotNull() & _uuid_ok(s["uuid"]))
    kind_ok = (((c["commitment_type"] == "financial") & _num(c["amount"]))
               | ((c["commitment_type"] == "volume") & _num(c["volume"])
                  & _int_or_null(c["volume"]) & c["volume_type"].isNotNull()))
    return (c["destination"].isNotNull() & c["serving_party"].isNotNull()
            & c["served_party"].isNotNull() & _uuid_ok(c["uuid"])
            & _all(c["serving_party"], lambda p: p.isNotNull())
            & _all(c["served_party"], lambda p: p.isNotNull())
            & c["service_rates"].isNotNull() & sr_ok & F.coalesce(kind_ok, F.lit(False)))


def _tap_ok(t: Column) -> Column:
    return (_parties_ok(t) & (t["model_type"] == "tap_rate") & _num(t["rate"])
            & _num(t["rate_unit"]) & t["rate_type"].isNotNull() & _num(t["charge_unit"])
            & t["charge_type"].isNotNull())


def _direction_ok(raw: Column, d: Column) -> Column:
    keys = F.json_object_keys(raw)
    return (
        raw.isNull()
        | (keys.isNotNull()
           & d["currency_code"].isNotNull() & _bool_ok(d["tax"])
           & (d["tap_rate_tax"].isNull() | _bool_ok(d["tap_rate_tax"]))
           & F.array_contains(keys, "tap_rate_currency_code")
           & d["iot_rates"].isNotNull() & d["commitments"].isNotNull() & d["tap_rates"].isNotNull()
           & _all(d["iot_rates"], _iot_ok) & _all(d["commitments"], _commit_ok)
           & _all(d["tap_rates"], _tap_ok))
    )


def _term_uuid(given: Column, contract: Column, path: Column) -> Column:
    return F.coalesce(F.lower(given), uuid_from_text(F.concat(contract, F.lit("|"), path)))


def _typed_direction(key: str, d: Column, contract: Column) -> Column:
    """Typed direction with numbers, booleans and default identifiers."""
    def at(kind: str, i: Column) -> Column:
        return F.concat(F.lit(f"{key}.{kind}["), i.cast("string"), F.lit("]"))

    def tier(t: Column) -> Column:
        return F.struct(
            lenient_double(t["rate"]).alias("rate"),
            lenient_double(t["rate_unit"]).alias("rate_unit"),
            t["rate_type"].alias("rate_type"),
            lenient_double(t["charge_unit"]).alias("charge_unit"),
            t["charge_type"].alias("charge_type"),
            lenient_double(t["threshold"]).cast("long").alias("threshold"),
            t["threshold_type"].alias("threshold_type"),
        )

    def iot(r: Column, i: Column) -> Column:
        return F.struct(
            _term_uuid(r["uuid"], contract, at("iot_rates", i)).alias("uuid"),
            r["uuid"].isNotNull().alias("uuid_given"),
            r["model_type"].alias("model_type"),
            r["service"].alias("service"),
            r["destination"].alias("destination"),
            r["serving_party"].alias("serving_party"),
            r["served_party"].alias("served_party"),
            _bool(r["back_to_first"]).alias("back_to_first"),
            lenient_double(r["balanced_rate"]).alias("balanced_rate"),
            lenient_double(r["balanced_rate_unit"]).alias("balanced_rate_unit"),
            r["balanced_rate_type"].alias("balanced_rate_type"),
            F.transform(r["tiers"], tier).alias("tiers"),
        )

    def commitment(c: Column, i: Column) -> Column:
        base = at("commitments", i)

        def sr(s: Column, j: Column) -> Column:
            p = F.concat(base, F.lit(".service_rates["), j.cast("string"), F.lit("]"))
            return F.struct(
                _term_uuid(s["uuid"], contract, p).alias("uuid"),
                s["uuid"].isNotNull().alias("uuid_given"),
                s["service"].alias("service"),
                lenient_double(s["rate"]).alias("rate"),
                lenient_double(s["rate_unit"]).alias("rate_unit"),
                s["rate_type"].alias("rate_type"),
            )

        return F.struct(
            _term_uuid(c["uuid"], contract, base).alias("uuid"),
            c["uuid"].isNotNull().alias("uuid_given"),
            c["commitment_type"].alias("commitment_type"),
            c["destination"].alias("destination"),
            c["serving_party"].alias("serving_party"),
            c["served_party"].alias("served_party"),
            lenient_double(c["amount"]).alias("amount"),
            lenient_double(c["volume"]).cast("long").alias("volume"),
            c["volume_type"].alias("volume_type"),
            F.transform(c["service_rates"], sr).alias("service_rates"),
        )

    def tap(t: Column, i: Column) -> Column:
        return F.struct(
            _term_uuid(t["uuid"], contract, at("tap_rates", i)).alias("uuid"),
            t["uuid"].isNotNull().alias("uuid_given"),
            t["model_type"].alias("model_type"),
            t["service"].alias("service"),
            t["destination"].alias("destination"),
            t["serving_party"].alias("serving_party"),
            t["served_party"].alias("served_party"),
            lenient_double(t["rate"]).alias("rate"),
            lenient_double(t["rate_unit"]).alias("rate_unit"),
            t["rate_type"].alias("rate_type"),
            lenient_double(t["charge_unit"]).alias("charge_unit"),
            t["charge_type"].alias("charge_type"),
        )

    tax = _bool(d["tax"])
    return F.struct(
        d["currency_code"].alias("currency_code"),
        tax.alias("tax"),
        F.coalesce(_bool(d["tap_rate_tax"]), tax).alias("tap_rate_tax"),
        d["tap_rate_tax"].isNotNull().alias("tap_rate_tax_given"),
        d["tap_rate_currency_code"].alias("tap_rate_currency_code"),
        F.transform(d["iot_rates"], iot).alias("iot_rates"),
        F.transform(d["commitments"], commitment).alias("commitments"),
        F.transform(d["tap_rates"], tap).alias("tap_rates"),
    )


def distinct_deals(deals: DataFrame) -> DataFrame:
    """One row per contract_uuid; rows sharing it are exact copies."""
    return deals.groupBy("contract_uuid").agg(
        F.min("hpmn").alias("hpmn"), F.min("vpmn").alias("vpmn"),
        F.min("updated_at").alias("updated_at"), F.min("deal_json").alias("deal_json"),
    )


@per_session
def _validity() -> Column:
    """Whether a document parses, over the columns ``_keys``, ``_doc`` and
    ``_d_<direction>`` of ``parse_deals``."""
    doc = F.col("_doc")
    period = doc["contract_period"]
    start = period["start_period"].try_cast("timestamp")
    end = period["end_period"].try_cast("timestamp")
    template = doc["contract_template_uuid"]
    add_ok = _all(doc["addendums"], lambda a: a["heading"].isNotNull() & a["content"].isNotNull()
                  & a["addendum_type"].isin("system", "custom") & _uuid_ok(a["org_uuid"]))
    ok = (
        F.col("_keys").isNotNull()
        & start.isNotNull() & end.isNotNull()
        & template.isNotNull() & ((template == "uploaded_contract") | template.rlike(LOOSE_UUID))
        & doc["client_uuid"].isNotNull() & doc["client_uuid"].rlike(LOOSE_UUID)
        & doc["partner_uuid"].isNotNull() & doc["partner_uuid"].rlike(LOOSE_UUID)
        & doc["laterality"].isin("unilateral", "bilateral")
        & (doc["direction"].isNull() | doc["direction"].isin("inbound", "outbound"))
        & doc["addendums"].isNotNull() & add_ok
    )
    for k in DIRECTIONS:
        ok = ok & _direction_ok(doc[k], F.col(f"_d_{k}"))
    return F.coalesce(ok, F.lit(False))


@per_session
def _typed_columns() -> tuple[Column, ...]:
    """The typed projection of ``parse_deals`` after ``parsed`` is known."""
    doc = F.col("_doc")
    period = doc["contract_period"]
    parsed = F.col("parsed")
    cid = F.col("contract_uuid")
    template = doc["contract_template_uuid"]
    typed = [
        F.when(parsed & doc[k].isNotNull(), _typed_direction(k, F.col(f"_d_{k}"), cid)).alias(k)
        for k in DIRECTIONS
    ]
    return (
        F.col("contract_uuid"), F.col("hpmn"), F.col("vpmn"), F.col("updated_at"), parsed,
        F.when(parsed, F.coalesce(doc["deal_type"], F.lit("AA12"))).alias("deal_type"),
        F.when(parsed, doc["deal_type"].isNull()).alias("deal_type_defaulted"),
        F.when(parsed, doc["laterality"]).alias("laterality"),
        F.when(parsed, period["start_period"].try_cast("timestamp")).alias("start_period"),
        F.when(parsed, period["end_period"].try_cast("timestamp")).alias("end_period"),
        F.when(parsed, period["start_period"]).alias("start_text"),
        F.when(parsed, period["end_period"]).alias("end_text"),
        F.when(parsed, doc["client_uuid"]).alias("client_uuid"),
        F.when(parsed, doc["partner_uuid"]).alias("partner_uuid"),
        F.when(parsed, template).alias("contract_template_uuid"),
        F.when(parsed, doc["direction"]).alias("direction"),
        F.when(parsed, doc["addendums"]).alias("addendums"),
        *typed,
    )


def parse_deals(deals: DataFrame) -> DataFrame:
    """Parse every distinct deal into a typed row.

    ``parsed`` is false for text that is not a JSON object, a required field
    that is absent or null, an unreadable number, boolean or identifier, or
    an unknown union tag. Typed columns are null for unparsed deals.
    """
    d = distinct_deals(deals)
    d = d.select("*", F.json_object_keys("deal_json").alias("_keys"),
                 F.from_json(F.col("deal_json"), DOCUMENT_SCHEMA).alias("_doc"))
    d = d.select("*", *[F.from_json(F.col("_doc")[k], DIRECTION_SCHEMA).alias(f"_d_{k}") for k in DIRECTIONS])
    # The validity flag is computed once in its own projection; the typed
    # columns refer to it instead of repeating the whole expression.
    d = d.withColumn("parsed", _validity())
    return d.select(*_typed_columns())


def deal_parse(deals: DataFrame) -> DataFrame:
    return parse_deals(deals).select(
        "contract_uuid", "parsed", "deal_type", "laterality", "start_period", "end_period",
        "client_uuid", "partner_uuid")


def deal_defaults(parsed: DataFrame) -> DataFrame:
    """Every place a default applies: deal type, TAP tax per direction and
    the identifier of every rate, commitment, service rate and TAP rate."""
    return parsed.where("parsed").select("contract_uuid", F.inline(_default_entries()))


@per_session
def _default_entries() -> Column:
    entry = "struct<path:string,field:string,value:string,defaulted:boolean>"

    def e(path: Column, field: str, value: Column, defaulted: Column) -> Column:
        return F.struct(path.alias("path"), F.lit(field).alias("field"),
                        value.cast("string").alias("value"), defaulted.alias("defaulted"))

    parts = [F.array(e(F.lit(""), "deal_type", F.col("deal_type"), F.col("deal_type_defaulted")))]

    def term_entries(k: str, kind: str):
        return lambda t, i: e(F.concat(F.lit(f"{k}.{kind}["), i.cast("string"), F.lit("]")),
                              "uuid", t["uuid"], ~t["uuid_given"])

    def commitment_entries(k: str):
        def one(c: Column, i: Column) -> Column:
            base = F.concat(F.lit(f"{k}.commitments["), i.cast("string"), F.lit("]"))
            srs = F.transform(c["service_rates"], lambda s, j: e(
                F.concat(base, F.lit(".service_rates["), j.cast("string"), F.lit("]")),
                "uuid", s["uuid"], ~s["uuid_given"]))
            return F.concat(F.array(e(base, "uuid", c["uuid"], ~c["uuid_given"])), srs)
        return one

    for k in DIRECTIONS:
        d = F.col(k)
        ents = [F.array(e(F.lit(k), "tap_rate_tax", F.lower(d["tap_rate_tax"].cast("string")),
                          ~d["tap_rate_tax_given"]))]
        for kind in ("iot_rates", "tap_rates"):
            ents.append(F.transform(d[kind], term_entries(k, kind)))
        ents.append(F.flatten(F.transform(d["commitments"], commitment_entries(k))))
        parts.append(F.when(d.isNotNull(), F.concat(*ents)).otherwise(F.array().cast(f"array<{entry}>")))
    return F.concat(*parts)


def _destinations(d: Column, kind: str, service: Column) -> Column:
    """Ordered destinations of one service within a direction, as the
    validation rules read them (see ``service_destinations``)."""
    if kind == "iot_rates":
        rates = F.filter(d["iot_rates"], lambda r: r["service"] == service)
        return F.flatten(F.transform(rates, lambda r, i: F.when(
            (i > 0) & (r["destination"] == "all"),
            F.array(F.lit("home"), F.lit("local"), F.lit("international"))).otherwise(F.array(r["destination"]))))
    if kind == "commitments":
        return F.flatten(F.transform(d["commitments"], lambda c: F.transform(
            F.filter(c["service_rates"], lambda s: s["service"] == service), lambda s: c["destination"])))
    return F.transform(F.filter(d["tap_rates"], lambda t: t["service"] == service), lambda t: t["destination"])


def _services(d: Column, kind: str) -> Column:
    if kind == "commitments":
        return F.array_distinct(F.flatten(F.transform(d["commitments"], lambda c: F.transform(
            c["service_rates"], lambda s: s["service"]))))
    return F.array_distinct(F.transform(d[kind], lambda t: t["service"]))


def destination_lists(d: Column) -> Column:
    """array<struct<kind, service, destinations>> for one direction."""
    def entry(kind: str):
        return lambda s: F.struct(F.lit(kind).alias("kind"), s.alias("service"),
                                  _destinations(d, kind, s).alias("destinations"))

    out = [F.transform(_services(d, kind), entry(kind)) for kind in KINDS]
    return F.filter(F.concat(*out), lambda x: F.size(x["destinations"]) > 0)


def service_destinations(parsed: DataFrame) -> DataFrame:
    return parsed.where("parsed").select("contract_uuid", F.inline(_destination_entries()))


@per_session
def _destination_entries() -> Column:
    def tagged(k: str):
        return lambda x: F.struct(F.lit(k).alias("direction"), x["kind"].alias("kind"),
                                  x["service"].alias("service"), x["destinations"].alias("destinations"))

    empty = F.array().cast("array<struct<kind:string,service:string,destinations:array<string>>>")
    per_dir = [F.transform(F.coalesce(destination_lists(F.col(k)), empty), tagged(k)) for k in DIRECTIONS]
    return F.concat(*per_dir)


def _rate_uuids(d: Column) -> Column:
    return F.transform(d["iot_rates"], lambda r: r["uuid"])


def perspective(parsed: DataFrame) -> DataFrame:
    """Each parsed deal seen by its client and by its partner: the view's
    ``inbound``/``outbound`` and ``direction``."""
    p = parsed.where("parsed")
    views = F.array(
        F.struct(F.lit("client").alias("viewer"), F.col("partner_to_client").alias("v_in"),
                 F.col("client_to_partner").alias("v_out")),
        F.struct(F.lit("partner").alias("viewer"), F.col("client_to_partner").alias("v_in"),
                 F.col("partner_to_client").alias("v_out")),
    )
    v = p.select("*", F.inline(views))
    direction = F.when(F.col("laterality") == "unilateral",
                       F.when(F.col("v_in").isNotNull(), F.lit("inbound")).otherwise(F.lit("outbound"))
                       ).otherwise(F.col("direction"))
    return v.withColumn("v_direction", direction)


def deal_to_perspective(parsed: DataFrame) -> DataFrame:
    return perspective(parsed).select(
        "contract_uuid", "viewer", F.col("v_direction").alias("direction"),
        _rate_uuids(F.col("v_in")).alias("inbound_rates"),
        _rate_uuids(F.col("v_out")).alias("outbound_rates"))


def deal_from_perspective(parsed: DataFrame) -> DataFrame:
    v = perspective(parsed)
    back_c2p = F.when(F.col("viewer") == "client", F.col("v_out")).otherwise(F.col("v_in"))
    back_p2c = F.when(F.col("viewer") == "client", F.col("v_in")).otherwise(F.col("v_out"))
    same = (back_c2p.eqNullSafe(F.col("client_to_partner")) & back_p2c.eqNullSafe(F.col("partner_to_client"))
            & F.col("inbound").isNull() & F.col("outbound").isNull())
    return v.select(
        "contract_uuid", "viewer",
        _rate_uuids(back_c2p).alias("c2p_rates"),
        _rate_uuids(back_p2c).alias("p2c_rates"),
        same.alias("round_trip"))


def matching_inbound(parsed: DataFrame) -> DataFrame:
    """The inbound direction used for matching usage: for a deal in stored
    form (with a client_to_partner or partner_to_client key) its client's
    view, i.e. partner_to_client; otherwise the document's own inbound."""
    stored = F.col("client_to_partner").isNotNull() | F.col("partner_to_client").isNotNull()
    return parsed.withColumn("match_inbound", F.when(stored, F.col("partner_to_client")).otherwise(F.col("inbound")))


TERM_STRUCT = ("struct<kind:string,term_pos:int,sr_pos:int,term_uuid:string,service_rate_uuid:string,"
               "service:string,destination:string,serving_party:array<string>,served_party:array<string>>")


def inbound_terms(valid: DataFrame) -> DataFrame:
    """One row per inbound negotiated rate, TAP rate and commitment service
    rate of each valid deal, with list positions (``deal_terms_flatten``)."""
    return matching_inbound(valid).select("contract_uuid", F.inline(_term_entries()))


@per_session
def _term_entries() -> Column:
    d = F.col("match_inbound")

    def term(kind: str, t: Column, i: Column, sr: Column | None = None, j: Column | None = None) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), i.cast("int").alias("term_pos"),
            (j if j is not None else F.lit(0)).cast("int").alias("sr_pos"),
            t["uuid"].alias("term_uuid"),
            (sr["uuid"] if sr is not None else F.lit(None).cast("string")).alias("service_rate_uuid"),
            (sr["service"] if sr is not None else t["service"]).alias("service"),
            t["destination"].alias("destination"),
            t["serving_party"].alias("serving_party"),
            t["served_party"].alias("served_party"),
        )

    rates = F.transform(d["iot_rates"], lambda t, i: term("iot_rate", t, i))
    taps = F.transform(d["tap_rates"], lambda t, i: term("tap_rate", t, i))
    commits = F.flatten(F.transform(d["commitments"], lambda c, i: F.transform(
        c["service_rates"], lambda s, j: term("commitment", c, i, s, j))))
    return F.when(d.isNotNull(), F.concat(rates, commits, taps)).otherwise(F.array().cast(f"array<{TERM_STRUCT}>"))
