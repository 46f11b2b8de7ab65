WITH cells AS {request_values}
SELECT request_id, instance_no, id, s.* EXCLUDE (subject), endpoint, id_marca, ultima_marca_comprada, id_marca_mode
FROM {unpack_scoring_requests} JOIN {segments_of_cells} s ON subject = struct_pack(request_id, instance_no)
