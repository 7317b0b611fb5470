-- The valid raw records that have an id, in the types of the stored table.
SELECT partida, save_seq, saved_at, text,
       text ->> '$.busqueda_id' AS busqueda_id,
       text ->> '$.oficina_registral' AS oficina_registral,
       text ->> '$.area_registral' AS area_registral,
       (text ->> '$.total_pages')::INT AS total_pages,
       from_json(if(json_exists(text, '$.asientos'), text -> '$.asientos', '[]'), '[{
           "codActo": "VARCHAR", "codRubro": "VARCHAR", "aaTitu": "VARCHAR", "numTitu": "VARCHAR",
           "descActo": "VARCHAR", "nsAsiento": "VARCHAR", "nsAsiePlaca": "VARCHAR",
           "numPlaca": "VARCHAR", "fgExonPub": "VARCHAR", "fgExonJud": "VARCHAR", "numPag": "INT",
           "idImgAsiento": "INT", "letraRubro": "VARCHAR", "nombreRubro": "VARCHAR",
           "fechaInscripcion": "VARCHAR", "numRef": "VARCHAR", "numPagRef": "VARCHAR",
           "listPag": [{"pagina": "VARCHAR", "nroPagRef": "VARCHAR"}],
           "nroPagTotalAiento": "VARCHAR", "refNumPart": "VARCHAR", "oficRegId": "VARCHAR",
           "regPubId": "VARCHAR", "areaRegId": "VARCHAR", "numPartida": "VARCHAR",
           "esSARP": "BOOLEAN"}]') AS asientos,
       from_json(if(json_exists(text, '$.fichas'), text -> '$.fichas', '[]'), '[{
           "numFicha": "VARCHAR", "fichaBis": "VARCHAR", "idImgFicha": "INT", "numPag": "INT",
           "listPag": [{"pagina": "VARCHAR", "nroPagRef": "VARCHAR"}]}]') AS fichas,
       from_json(if(json_exists(text, '$.folios'), text -> '$.folios', '[]'), '[{
           "nuFoja": "VARCHAR", "nuTomo": "VARCHAR", "idImgFolio": "INT", "nsCade": "INT",
           "nroPagRef": "VARCHAR"}]') AS folios,
       if(json_exists(text, '$.raw_response'), text ->> '$.raw_response', '{}') AS raw_response,
       text ->> '$.scraped_at' AS scraped_at,
       (text ->> '$.is_sarp')::BOOLEAN AS is_sarp,
       text ->> '$.sarp_source' AS sarp_source
FROM judged
WHERE verdict = 'ok' AND partida IS NOT NULL
