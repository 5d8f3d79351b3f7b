-- Every media file with what its path says about it.
SELECT path,
       try_cast(regexp_extract(pieces[1], '^\d{4}-\d\d-\d\d$') AS DATE) AS scrape_date,
       pieces[-2] AS channel,
       pieces[-1] AS file_name,
       if(contains(file_name[2:], '.'), lower(string_split(file_name, '.')[-1]), '') AS extension,
       extension IN ('jpg', 'jpeg', 'png', 'webp', 'bmp', 'tif', 'tiff') AS is_image,
       octet_length(content) AS size_bytes
FROM (SELECT *, string_split(path, '/') AS pieces FROM media_files)
