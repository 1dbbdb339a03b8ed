"""Brute-force discovery of keys, dependencies and table relationship graphs."""

import hashlib
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from itertools import combinations, permutations

from tests.brute_force.data import group_by
from tests.brute_force.landed import counted, iter_column_pairs, pii_labels
from tests.brute_force.text import present


def iter_foreign_key_candidates(data):
    """Yield names and value counts for each child column paired with another table's key column."""

    def profile_column(values):
        counts = counted(values)
        return counts, 0 < len(counts) == counts.total() >= len(values) - 1

    for (schema, t1, t2, c1, c2), first, second in iter_column_pairs(
        data.tables, profile_column
    ):
        if second[1]:
            yield (schema, t1, c1, t2, c2), first[0], second[0]
        if first[1]:
            yield (schema, t2, c2, t1, c1), second[0], first[0]


def search(graph, start):
    """Return the shortest path from `start` to every reachable node, including itself.

    Uses breadth-first search and breaks ties lexicographically.
    """
    paths, queue = {start: [start]}, [start]
    for node in queue:
        for neighbour in sorted(graph[node] - paths.keys()):
            paths[neighbour] = [*paths[node], neighbour]
            queue.append(neighbour)
    return paths


def get_parents_by_child(data):
    parents = defaultdict(set)
    for schema, child, _, parent, *_ in foreign_key_candidates(data):
        parents[schema, child].add((schema, parent))
    return parents


def keys_across_files(data):
    for table in data.tables:
        for name in table.columns:
            per_file = [
                file.columns[name] for file in table.files if file.columns.get(name)
            ]
            if len(per_file) > 1 and all(
                len(set(values)) == len(values) for values in per_file
            ):
                counts = Counter(value for values in per_file for value in values)
                duplicates = [count for count in counts.values() if count > 1]
                sizes = len(per_file), counts.total()
                yield *table.key, name, *sizes, len(duplicates), sum(
                    duplicates
                ), not duplicates


def composite_keys(data):
    for table in data.tables:
        distinct = {name: len(set(values)) for name, values in table.columns.items()}
        for col1, col2 in combinations(
            sorted(n for n in distinct if distinct[n] < table.size), 2
        ):
            if (
                len(set(zip(table.columns[col1], table.columns[col2], strict=True)))
                == table.size
            ):
                yield *table.key, col1, col2, table.size, distinct[col1], distinct[col2]


def functional_dependencies(data):
    for table in data.tables:
        distinct = {name: len(set(values)) for name, values in table.columns.items()}
        distinct_row_count = len(set(table.records))
        for lhs, rhs in permutations(distinct, 2):
            if distinct[lhs] < distinct_row_count and distinct[rhs] > 1:
                pairs = set(zip(table.columns[lhs], table.columns[rhs], strict=True))
                if len(pairs) == distinct[lhs]:
                    yield *table.key, lhs, rhs, distinct[lhs], distinct[rhs]


def find_minimal_keys(columns):
    distinct_row_count = len(set(zip(*columns.values(), strict=True)))
    keys = []
    for key_size in range(1, len(columns) + 1):
        for names in combinations(columns, key_size):
            if not any(set(key) <= set(names) for key in keys):
                if (
                    len(set(zip(*map(columns.get, names), strict=True)))
                    == distinct_row_count
                ):
                    keys.append(names)
    return [(",".join(key), len(key)) for key in keys]


def minimal_keys(data):
    return find_minimal_keys(data.cleaned("timecards"))


def foreign_key_candidates(data):
    return [
        (*names, child.total(), len(child), len(parent), len(child) / len(parent))
        for names, child, parent in iter_foreign_key_candidates(data)
        if child.keys() <= parent.keys() and 10 * len(child) >= 9 * len(parent)
    ]


def orphan_values(data):
    for names, child, parent in iter_foreign_key_candidates(data):
        orphans = child.keys() - parent.keys()
        if 10 * sum(map(child.get, orphans)) <= child.total():
            if 2 * (len(child) - len(orphans)) >= len(parent):
                yield from ((*names, value, child[value]) for value in orphans)


def composite_foreign_keys(data):
    tables = {table.key: table for table in data.tables}

    @cache
    def count_pairs(table_key, col1, col2):
        zipped = zip(
            tables[table_key].columns[col1],
            tables[table_key].columns[col2],
            strict=True,
        )
        return Counter(pair for pair in zipped if None not in pair)

    for schema, parent, first, second, *_ in composite_keys(data):
        parent_counts = count_pairs((schema, parent), first, second)
        for child in (
            t for t in data.tables if t.schema == schema and t.name != parent
        ):
            for columns in permutations(child.columns, 2):
                counts = count_pairs(child.key, *columns)
                if len(counts) > 1 and counts.keys() <= parent_counts.keys():
                    yield *child.key, *columns, parent, first, second, counts.total(), len(
                        counts
                    )


def column_domains(data):
    values = {column: set(present(cells)) for column, cells in data.columns.items()}
    values = {
        column: distinct for column, distinct in values.items() if len(distinct) >= 5
    }
    graph = defaultdict(set)
    for columns in group_by(values, lambda column: column[0]).values():
        for col1, col2 in permutations(columns, 2):
            shared = len(values[col1] & values[col2])
            if 2 * shared >= len(values[col1]) + len(values[col2]) - shared:
                graph[col1].add(col2)
    for column in values:
        domain = search(graph, column)
        yield *column, *min(domain)[1:], len(domain), len(
            set().union(*map(values.get, domain))
        )


def join_paths(data):
    graph = defaultdict(set)
    for child, parents in get_parents_by_child(data).items():
        for parent in parents:
            graph[child].add(parent)
            graph[parent].add(child)
    for table in data.tables:
        for target, path in search(graph, table.key).items():
            if target != table.key:
                yield *table.key, target[1], len(path) - 1, [name for _, name in path]


def table_load_order(data):
    parents = get_parents_by_child(data)
    reachable = {table.key: set(search(parents, table.key)) for table in data.tables}
    components = {
        t: {other for other in reachable[t] if t in reachable[other]} for t in reachable
    }

    @cache
    def get_level(table):
        return max(
            (1 + get_level(dep) for dep in reachable[table] - components[table]),
            default=0,
        )

    return [
        (*t, min(members)[1], len(members), get_level(t))
        for t, members in components.items()
    ]


def pii_reach(data):
    parents = get_parents_by_child(data)
    sources = group_by(
        (row for row in pii_labels(data) if row[3] != "None"), lambda row: row[:2]
    )
    for table in data.tables:
        for target, path in search(parents, table.key).items():
            if target in sources:
                yield *table.key, target[1], len(path) - 1, sorted(
                    {r[3] for r in sources[target]}
                )


def subject_records(data):
    value_index = defaultdict(list)
    for table in data.tables:
        for name, values in table.columns.items():
            for (file, row_no), value in zip(table.origins, values, strict=True):
                value_index[*table.key, name, value].append(
                    (file.key, row_no, *table.key)
                )
    graph = defaultdict(set)
    for (*_, value), records in value_index.items():
        graph[value].update(records)
    for schema, *edge in (fk[:5] for fk in foreign_key_candidates(data)):
        for value in present(data.columns[schema, *edge[2:]]):
            (parent,) = value_index[schema, *edge[2:], value]
            graph[parent].update(value_index[schema, *edge[:2], value])
    employees = data.cleaned("employees")
    terminated = {
        code
        for code, date in zip(employees["employee_code"], employees["termination_date"])
        if date
    }
    for code in present(terminated):
        paths = search(graph, code)
        yield from (
            (code, *node, len(path) - 2) for node, path in paths.items() if node != code
        )


def erase_subject_records(data):
    tables = {table.key: table for table in data.tables}
    parents = defaultdict(set)

    def get_non_null_cells(schema, name, column):
        row_ids = [(file.key, row_no) for file, row_no in tables[schema, name].origins]
        pairs = zip(tables[schema, name].columns[column], row_ids, strict=True)
        return [(value, row_id) for value, row_id in pairs if value is not None]

    for schema, *edge in (fk[:5] for fk in foreign_key_candidates(data)):
        parent_index = dict(get_non_null_cells(schema, *edge[2:]))
        for value, row_id in get_non_null_cells(schema, *edge[:2]):
            parents[row_id].add(parent_index[value])
    landed_at = {file.key: file.landed_at for file in data.files}
    latest = max(landed_at.values(), default=None)
    subject_rows = {row[1:3] for row in subject_records(data)}
    on_hold = {
        row_id
        for row_id in subject_rows
        if latest - landed_at[row_id[0]] < timedelta(30)
    }
    retained = search(parents | {"held": on_hold}, "held").keys()
    for table in data.tables:
        rows = subject_rows & {(file.key, row_no) for file, row_no in table.origins}
        erased, *retained_counts = map(
            len, (rows - retained, rows & on_hold, (rows - on_hold) & retained)
        )
        yield *table.key, table.size, erased, *retained_counts, table.size - erased


def publish_masked_lake(data):
    graph = defaultdict(set)
    graph["personal"] = {row[:3] for row in pii_labels(data) if row[3] != "None"}
    for schema, *edge in (fk[:5] for fk in foreign_key_candidates(data)):
        graph[schema, *edge[:2]].add((schema, *edge[2:]))
        graph[schema, *edge[2:]].add((schema, *edge[:2]))
    masked_columns = search(graph, "personal")
    for table in data.tables:
        for i, (file, row_no) in enumerate(table.origins):
            fields = {name: table.columns[name][i] for name in file.names}
            hashed = {
                name: hashlib.sha256(f"demo-secret:{value}".encode()).hexdigest()
                for name, value in fields.items()
                if value is not None and (*table.key, name) in masked_columns
            }
            yield file.key, row_no, *table.key, list((fields | hashed).values()), len(
                hashed
            )


def publish_joined_tables(data):
    tables = {table.key: table for table in data.tables}
    foreign_keys = defaultdict(dict)
    for fk in sorted(foreign_key_candidates(data), key=lambda fk: (-fk[-1], *fk[3:5])):
        foreign_keys[fk[:2]].setdefault(fk[2], (tables[fk[0], fk[3]], fk[4]))

    def iter_paths(table, columns, visited, row_indices):
        for column, (parent, key) in foreign_keys[table.key].items():
            if parent.name not in visited:
                key_index = {
                    value: i for i, value in enumerate(parent.columns[key])
                } | {None: None}
                values = table.columns[column]
                matches = [
                    i if i is None else key_index[values[i]] for i in row_indices
                ]
                yield [*columns, column], parent, matches
                yield from iter_paths(
                    parent, [*columns, column], {*visited, parent.name}, matches
                )

    for table in data.tables:
        paths = list(iter_paths(table, [], {table.name}, range(table.size)))
        paths.sort(key=lambda path: (len(path[0]), path[0]))
        for path_no, (columns, target, row_indices) in enumerate(paths, 1):
            parents = zip(target.origins, target.records, strict=True)
            target_rows = [
                (file.key, row_no, list(values)) for (file, row_no), values in parents
            ]
            for (file, row_no), i in zip(table.origins, row_indices, strict=True):
                joined_row = (None, None, None) if i is None else target_rows[i]
                yield file.key, row_no, path_no, *table.key, columns, target.name, *joined_row
