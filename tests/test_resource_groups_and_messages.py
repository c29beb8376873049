"""Groups of linked resources, CSV messages and deletes that follow a renamed table."""

import json

from tests.conftest import data_dir
from tidemark.plans import forms, resources
from tidemark.plans.versions import VersionedTable
from tidemark.session import read_table, work_dir
from tidemark.spec import SyncContext


def expected_groups(spark, folder):
    """Each resource's least reachable one, found by walking plain dictionaries."""
    tables = {n: [r.asDict() for r in read_table(spark, folder, n).collect()] for n in resources.RESOURCE_KEYS}
    name = {t: (lambda r, t=t: f"{t}/{r[resources.RESOURCE_KEYS[t]]}") for t in tables}

    def elements(text, key):
        try:
            value = json.loads(text or "null")
        except ValueError:
            return []
        return [e.get(key) for e in value if isinstance(e, dict)] if isinstance(value, list) else []

    links = {name[t](r): set() for t in tables for r in tables[t]}

    def link(left, left_values, right, right_value):
        index = {}
        for r in tables[right]:
            index.setdefault(right_value(r), []).append(name[right](r))
        for r in tables[left]:
            for v in left_values(r):
                for other in index.get(v, ()) if v else ():
                    links[name[left](r)].add(other)
                    links[other].add(name[left](r))

    link("cloud_volumes", lambda r: elements(r["attachments"], "InstanceId"), "cloud_instances", lambda r: r["instance_id"])
    link("elastic_ips", lambda r: [r["instance_id"]], "cloud_instances", lambda r: r["instance_id"])
    link("nat_gateways", lambda r: elements(r["nat_gateway_addresses"], "PublicIp"), "elastic_ips", lambda r: r["public_ip"])
    link("mfa_devices", lambda r: [r["user_name"] and (r["account_id"], r["user_name"])], "iam_users", lambda r: (r["account_id"], r["user_name"]))
    found = {}
    for start in sorted(links):
        if start in found:
            continue
        group, todo = {start}, [start]
        while todo:
            new = links[todo.pop()] - group
            group |= new
            todo += new
        found |= {node: (start, len(group)) for node in group}
    return found


def test_linked_resource_groups(spark):
    for sf in ("sf0.001", "odd"):
        got = resources.linked_resource_groups(spark, data_dir(sf)).collect()
        assert len({(r.table_name, r.resource_key) for r in got}) == len(got)
        assert {f"{r.table_name}/{r.resource_key}": (r.group_id, r.group_size) for r in got} == expected_groups(spark, data_dir(sf))


def test_deletes_follow_a_renamed_table(spark):
    root, template = work_dir(spark, "routed"), "raw_{{.OldName}}"
    rows = spark.sql(
        "SELECT id, 'crm' AS _source_name, timestamp'2025-01-01' + make_dt_interval(id) AS _sync_time FROM VALUES (0), (1), (2) AS t(id)"
    )
    VersionedTable(spark, f"{root}/raw_people").commit(rows)
    left = forms.delete_routed(spark, root, "people", template, stale_for=SyncContext("2025-01-02T00:00:00Z", "crm"))
    assert sorted(r.id for r in left.collect()) == [1, 2]
    left = forms.delete_routed(spark, root, "people", template, groups=[{"predicates": [{"column": "id", "value": "2"}]}])
    assert [r.id for r in left.collect()] == [1]
