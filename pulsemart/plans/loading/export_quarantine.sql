-- with: judged_files
SELECT user_id, exported_at, file_name, reason, coalesce(faulty_record, 0) AS record_no,
       if(reason = 'field_count', len(header), NULL)::INT AS expected_fields,
       if(reason = 'field_count', faulty_width, NULL)::INT AS found_fields
FROM judged_files
WHERE reason IS NOT NULL
