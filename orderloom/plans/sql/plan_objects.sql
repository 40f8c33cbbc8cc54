-- Every plan file as a JSON object, which is empty if the file is broken.
SELECT file_name, if(json_type(try_cast(content AS JSON)) = 'OBJECT', content, '{}')::JSON AS plan FROM plan_files
