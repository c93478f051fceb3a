SELECT customer AS key,
       concat('{"customer":', to_json(customer),
              ',"score":' || to_json(score_text),
              ',"email":', to_json(email), ',"birthYear":', to_json(birthYear), '}') AS value
FROM pairs
