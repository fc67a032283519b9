SELECT series_ref, datasource_uid, metric, map_from_entries(labels) AS label_map FROM series_labels
