-- The JSON type due at each place of a record.
SELECT prefix || unnest(string_split(fields, ' ')) AS place, expected
FROM (VALUES
    ('$.', 'oficina_registral area_registral raw_response scraped_at sarp_source', 'string'),
    ('$.', 'total_pages', 'integer'),
    ('$.', 'is_sarp asientos[].esSARP', 'boolean'),
    ('$.', 'asientos fichas folios asientos[].listPag fichas[].listPag', 'array'),
    ('$.', 'asientos[] fichas[] folios[] asientos[].listPag[] fichas[].listPag[]', 'object'),
    ('$.asientos[].', 'codActo codRubro aaTitu numTitu descActo nsAsiento nsAsiePlaca', 'string'),
    ('$.asientos[].', 'numPlaca fgExonPub fgExonJud letraRubro nombreRubro', 'string'),
    ('$.asientos[].', 'fechaInscripcion numRef numPagRef nroPagTotalAiento', 'string'),
    ('$.asientos[].', 'refNumPart oficRegId regPubId areaRegId numPartida', 'string'),
    ('$.asientos[].', 'listPag[].pagina listPag[].nroPagRef', 'string'),
    ('$.asientos[].', 'numPag idImgAsiento', 'integer'),
    ('$.fichas[].', 'numFicha fichaBis listPag[].pagina listPag[].nroPagRef', 'string'),
    ('$.fichas[].', 'idImgFicha numPag', 'integer'),
    ('$.folios[].', 'nuFoja nuTomo nroPagRef', 'string'),
    ('$.folios[].', 'idImgFolio nsCade', 'integer')
) AS groups (prefix, fields, expected)
