from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA, schema_from_table
from oblivio.sources.tables import read_table


def test_declared_forms(spark, small):
    table = read_table(spark, small, "schema_columns")
    forms = {f: schema_from_table(table, f) for f in ("json_schema", "column_list", "struct_draft", "record_draft")}
    roles = lambda s: [(c.name, c.spark_type, c.is_key, c.is_personal) for c in s.columns]
    assert roles(forms["json_schema"]) == roles(SUBSCRIPTION_SCHEMA)
    types = {f: [c.spark_type for c in s.columns] for f, s in forms.items()}
    assert types == {
        "json_schema": ["bigint", "string", "string", "string", "string"],
        "column_list": ["bigint", "string", "string", "string", "string"],
        "struct_draft": ["int", "string", "string", "string", "timestamp_ntz"],
        "record_draft": ["int", "string", "string", "string", "string"],
    }
    for s in forms.values():
        assert s.names == SUBSCRIPTION_SCHEMA.names
        assert s.key == "IdentifiantClient"
        assert s.personal == ["Nom", "Prenom", "Adresse"]
    assert forms["struct_draft"].columns[4].fmt == "dd/MM/yyyy"
    assert str(forms["struct_draft"].struct()["DateDeSouscription"].dataType) == "TimestampNTZType()"
