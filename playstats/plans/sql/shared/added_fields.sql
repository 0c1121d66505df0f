members[list_position(names, 'client')] AS client,
CASE WHEN json_type(client) = 'OBJECT' THEN list_reverse(json_keys(client)) END AS client_names,
list_reverse(json_extract(client, '$.*'))[list_position(client_names, 'app_version')] AS sent_version,
list_reverse(json_extract(client, '$.*'))[list_position(client_names, 'network')] AS sent_network,
members[list_position(names, 'experiments')] AS sent_experiments,
CASE WHEN json_type(sent_version) = 'VARCHAR' THEN sent_version ->> '$' END AS app_version,
CASE WHEN json_type(sent_network) = 'VARCHAR' THEN sent_network ->> '$' END AS network,
CASE WHEN json_type(sent_experiments) = 'ARRAY' THEN json_extract(sent_experiments, '$[*]') END AS experiment_items
