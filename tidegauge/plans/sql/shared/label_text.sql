-- An expression: the non-empty entries of the column label_map as compact JSON with sorted keys.
'{' || coalesce(array_to_string(
    [to_json(name) || ':' || to_json(label_map[name]) FOR name IN list_sort(map_keys(label_map))
        IF label_map[name] <> ''],
    ','), '') || '}'
